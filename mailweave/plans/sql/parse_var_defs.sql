-- Uses: parsed_definitions
SELECT DISTINCT run_id, module_id, var_position, table_name, key_cols, content_cols
FROM parsed_definitions
WHERE status = 'valid'
