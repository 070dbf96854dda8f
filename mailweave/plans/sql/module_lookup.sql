-- Uses: winning_entries
SELECT run_id, content_id, col_name, lookup_key, col_value FROM winning_entries
