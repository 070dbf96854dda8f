-- Uses: validate_run_requests, run_scopes, classify_var_defs, parse_var_defs
-- Uses: missing_table_gate, missing_column_gate
SELECT run_id,
       CASE WHEN status <> 'valid' THEN 'bad_parameters'
            WHEN run_id NOT IN (SELECT run_id FROM run_flags) THEN 'no_flag'
            WHEN run_id NOT IN (SELECT run_id FROM run_scopes) THEN 'no_scope'
            WHEN run_id IN (SELECT run_id FROM classify_var_defs WHERE status LIKE 'reject%')
                THEN 'malformed'
            WHEN run_id IN (SELECT run_id FROM missing_table_gate) THEN 'missing_table'
            WHEN run_id IN (SELECT run_id FROM missing_column_gate) THEN 'missing_column'
            ELSE 'ok'
       END AS outcome,
       (SELECT count(*) FROM parse_var_defs s WHERE s.run_id = r.run_id) AS spec_count,
       (SELECT count(DISTINCT table_name) FROM parse_var_defs s WHERE s.run_id = r.run_id)
           AS table_count
FROM validate_run_requests r
