-- Every value of the content tables as text, one row per row and column.
SELECT 'hotel_content' AS table_name, *
FROM (SELECT row_id AS id, COLUMNS(*)::VARCHAR FROM hotel_content)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'destination_content', *
FROM (SELECT row_id AS id, COLUMNS(*)::VARCHAR FROM destination_content)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'config_loyalty', *
FROM (SELECT row_id AS id, COLUMNS(*)::VARCHAR FROM config_loyalty)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
