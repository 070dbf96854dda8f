-- The hotel content after its changes, in the form of content_rows.
-- Uses: merge_hotel_changes
SELECT 'hotel_content' AS table_name, id AS row_id,
       map_from_entries(list((column_name, if(column_name = 'locale', lower(cell), cell))))
           AS texts,
       texts['tpid']::BIGINT AS tpid,
       texts['eapid']::BIGINT AS eapid
FROM (SELECT row_id AS id, COLUMNS(*)::VARCHAR FROM merge_hotel_changes)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
GROUP BY id
