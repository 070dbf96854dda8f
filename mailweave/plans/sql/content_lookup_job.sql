-- Uses: folder_holders, module_lookup
SELECT folder, run_id, content_id, col_name, lookup_key, col_value
FROM folder_holders
JOIN module_lookup USING (run_id)
