-- The entries that every content row would give if it won its key.
-- Uses: served_columns, content_rows
SELECT s.*, r.row_id,
       [texts[k] FOR k IN string_split(key_cols, '##')] AS key_pieces,
       list_reduce(key_pieces, lambda a, b: a || b) AS lookup_key,
       texts[lower(col_name)] AS col_value,
       texts['brand'] AS brand,
       texts['updated_at']::TIMESTAMP AS updated_at
FROM served_columns s
JOIN content_rows r USING (table_name, tpid, eapid)
