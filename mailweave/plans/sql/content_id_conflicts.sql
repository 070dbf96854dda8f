-- Uses: spec_columns
WITH shared AS (
    SELECT run_id, content_id,
           count(DISTINCT (module_id, var_position, table_name, key_cols, content_cols))
               AS spec_count
    FROM spec_columns
    GROUP BY ALL
    HAVING spec_count > 1
), shown AS (
    SELECT run_id, content_id, col_name, count(*) AS specs
    FROM spec_columns
    WHERE col_role = 'content'
    GROUP BY ALL
)
SELECT run_id, content_id, spec_count,
       string_agg(col_name, '##' ORDER BY col_name) AS all_cols,
       coalesce(string_agg(col_name, '##' ORDER BY col_name) FILTER (specs < spec_count), '')
           AS at_risk_cols
FROM shared
JOIN shown USING (run_id, content_id)
GROUP BY run_id, content_id, spec_count
