-- Uses: candidate_entries
SELECT run_id, content_id, col_name, lookup_key, col_value, row_id
FROM candidate_entries
WHERE brand = 'HOUSE'
QUALIFY row_id = max(row_id) OVER (PARTITION BY run_id, content_id, col_name, lookup_key)
