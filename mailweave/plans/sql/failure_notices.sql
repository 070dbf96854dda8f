-- Uses: run_outcomes, run_process_config, missing_table_gate, spec_columns
WITH blamed AS (
    SELECT run_id, 'missing_table' AS outcome, table_name FROM missing_table_gate
    UNION ALL
    SELECT run_id, 'missing_column', table_name
    FROM spec_columns
    WHERE NOT available
    GROUP BY run_id, module_id, var_position, table_name, key_cols, content_cols
)
SELECT run_id, outcome, locale_name, country,
       CASE outcome WHEN 'missing_table' THEN 1000 END AS error_code,
       string_agg(table_name, '#' ORDER BY table_name) AS table_names
FROM run_outcomes
JOIN blamed USING (run_id, outcome)
JOIN run_requests USING (run_id)
JOIN run_process_config USING (run_id)
GROUP BY ALL
