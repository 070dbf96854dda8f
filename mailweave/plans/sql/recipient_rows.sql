-- Every recipient once, as a map from column name to text.
SELECT id AS recipient_id,
       map_from_entries(list((column_name, cell))) AS texts,
       texts['run_id']::BIGINT AS run_id,
       texts['campaign_id']::BIGINT AS campaign_id
FROM (SELECT DISTINCT recipient_id AS id, COLUMNS(*)::VARCHAR FROM travelers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
GROUP BY id
