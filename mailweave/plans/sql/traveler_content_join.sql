-- Uses: recipient_keys, module_lookup
SELECT a.* EXCLUDE (asked_pieces), e.run_id IS NOT NULL AS matched, e.col_value
FROM recipient_keys a
LEFT JOIN module_lookup e USING (run_id, content_id, col_name, lookup_key)
