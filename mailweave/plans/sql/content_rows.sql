-- Every content row as a map from column name to text, with the locale in lower case.
-- Uses: content_cells
SELECT table_name, id AS row_id,
       map_from_entries(list((column_name, if(column_name = 'locale', lower(cell), cell))))
           AS texts,
       texts['tpid']::BIGINT AS tpid,
       texts['eapid']::BIGINT AS eapid
FROM content_cells
GROUP BY table_name, id
