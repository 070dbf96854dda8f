-- Uses: parsed_definitions
SELECT run_id, module_id, var_position, var_source, var_structure, status, count(*) AS row_count
FROM parsed_definitions
GROUP BY ALL
