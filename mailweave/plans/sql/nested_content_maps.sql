-- Uses: served_columns, module_lookup
SELECT run_id, content_id, col_name, lookup_key, col_value,
       count(lookup_key) OVER (PARTITION BY run_id, content_id, col_name) AS map_size
FROM served_columns
LEFT JOIN (FROM module_lookup WHERE lookup_key IS NOT NULL) USING (run_id, content_id, col_name)
