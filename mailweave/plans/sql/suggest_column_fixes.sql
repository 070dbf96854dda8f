-- Uses: missing_column_gate, content_columns
WITH unknown AS (
    SELECT table_name, col_name, count(DISTINCT run_id) AS run_count
    FROM missing_column_gate
    GROUP BY ALL
)
-- This levenshtein compares bytes, so each non-ASCII character is first made a single one.
SELECT table_name, col_name, run_count,
       levenshtein(regexp_replace(lower(col_name), '[^[:ascii:]]', '?', 'g'), column_name)::INT
           AS distance,
       CASE WHEN distance <= 2 THEN column_name END AS suggestion
FROM unknown
JOIN content_columns USING (table_name)
QUALIFY row_number() OVER (PARTITION BY table_name, col_name ORDER BY distance, column_name) = 1
