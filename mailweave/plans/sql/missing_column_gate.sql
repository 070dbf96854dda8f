-- Uses: spec_columns, content_columns
SELECT DISTINCT run_id, module_id, var_position, table_name, col_role, col_name
FROM spec_columns
WHERE NOT available AND table_name IN (SELECT table_name FROM content_columns)
