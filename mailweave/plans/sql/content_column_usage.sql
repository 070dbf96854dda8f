-- Uses: content_columns, spec_columns
WITH uses AS (
    SELECT DISTINCT * REPLACE (lower(col_name) AS col_name) FROM spec_columns
)
SELECT c.table_name, c.column_name AS col_name,
       count(*) FILTER (col_role = 'key') AS key_specs,
       count(*) FILTER (col_role = 'content') AS content_specs,
       count(DISTINCT module_id) AS module_count,
       count(DISTINCT run_id) AS run_count
FROM content_columns c
LEFT JOIN uses u ON u.table_name = c.table_name AND u.col_name = lower(c.column_name)
GROUP BY c.table_name, c.column_name
