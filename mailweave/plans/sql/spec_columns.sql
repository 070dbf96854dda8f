-- Every column that a spec names, and whether the spec's table has it.
-- Uses: parse_var_defs, content_columns
WITH named AS (
    SELECT *, 'key' AS col_role, unnest(string_split(key_cols, '##')) AS col_name
    FROM parse_var_defs
    UNION
    SELECT *, 'content', unnest(string_split(content_cols, '##')) FROM parse_var_defs
)
SELECT n.*,
       module_id || n.table_name || replace(key_cols, '##', '') || var_position AS content_id,
       c.column_name IS NOT NULL AS available
FROM named n
LEFT JOIN content_columns c
  ON c.table_name = n.table_name AND lower(c.column_name) = lower(n.col_name)
