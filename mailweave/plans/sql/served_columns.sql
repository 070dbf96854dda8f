-- The content columns of the specs that can be served, pooled per content id.
-- Uses: spec_columns, run_scopes
SELECT DISTINCT run_id, module_id, content_id, tpid, eapid, table_name,
       lower(key_cols) AS key_cols, col_name
FROM spec_columns s
JOIN run_scopes USING (run_id)
QUALIFY col_role = 'content' AND bool_and(available) OVER (
    PARTITION BY run_id, module_id, var_position, table_name, s.key_cols, content_cols
)
