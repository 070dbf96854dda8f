-- Uses: candidate_entries
SELECT *
FROM candidate_entries
QUALIFY row_id = max(row_id) OVER (PARTITION BY run_id, content_id, col_name, lookup_key)
