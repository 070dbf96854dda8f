-- Uses: parse_var_defs, route_content_tables, content_columns
SELECT run_id, table_name,
       CASE WHEN store IS NULL THEN 'unrouted' ELSE 'unreadable' END AS reason,
       1000 AS error_code,
       count(*) AS spec_count
FROM route_content_tables
JOIN parse_var_defs USING (run_id, table_name)
WHERE store IS NULL OR table_name NOT IN (SELECT table_name FROM content_columns)
GROUP BY ALL
