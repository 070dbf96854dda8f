-- Uses: candidate_entries
SELECT run_id, content_id, col_name, separated_key AS lookup_key, col_value
FROM (
    SELECT *, list_reduce(key_pieces, lambda a, b: a || '|' || b) AS separated_key
    FROM candidate_entries
)
QUALIFY row_id = max(row_id) OVER (PARTITION BY run_id, content_id, col_name, separated_key)
