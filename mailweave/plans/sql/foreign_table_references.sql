-- Uses: parsed_definitions
WITH tokens AS (
    SELECT *, 'key' AS col_role, unnest(entries) AS token FROM parsed_definitions
    UNION ALL
    SELECT *, 'content', unnest(markers) FROM parsed_definitions
)
SELECT DISTINCT run_id, module_id, var_position, table_name, col_role,
       string_split(token, '.')[1] AS named_table,
       string_split(token, '.')[2] AS col_name
FROM tokens
WHERE status = 'valid' AND col_name <> '' AND named_table <> table_name
