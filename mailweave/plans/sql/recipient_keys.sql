-- The key by which each recipient asks for each content column that they need.
-- Uses: recipient_rows, active_var_defs, served_columns
SELECT recipient_id, run_id, content_id, col_name,
       [if(k = 'locale', lower(texts[k]), texts[k]) FOR k IN string_split(key_cols, '##')]
           AS asked_pieces,
       list_reduce(asked_pieces, lambda a, b: a || b) AS lookup_key
FROM recipient_rows
JOIN (SELECT DISTINCT run_id, campaign_id, module_id FROM active_var_defs)
    USING (run_id, campaign_id)
JOIN served_columns USING (run_id, module_id)
