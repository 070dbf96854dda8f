-- Uses: parse_var_defs
SELECT n.run_id, n.table_name,
       CASE WHEN n.table_name = 'config_loyalty' THEN 'environment'
            WHEN count(t.route_id) = 0 THEN NULL
            WHEN last(t.server_name ORDER BY t.route_id) = 'CONTENT_LINK' THEN 'linked'
            ELSE 'default'
       END AS store,
       max(t.route_id) AS route_id,
       count(t.route_id) AS route_count
FROM (SELECT DISTINCT run_id, table_name FROM parse_var_defs) n
JOIN run_requests r USING (run_id)
LEFT JOIN table_routes t
  ON t.table_name = n.table_name AND t.env_type = r.env_type AND t.table_name <> 'config_loyalty'
GROUP BY n.run_id, n.table_name
