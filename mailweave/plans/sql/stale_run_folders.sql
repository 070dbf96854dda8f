-- Uses: folder_holders, served_columns, refresh_shared_lookup
SELECT folder, run_id,
       count(*) FILTER (change_kind = 'added') AS added,
       count(*) FILTER (change_kind = 'removed') AS removed,
       count(*) FILTER (change_kind = 'changed') AS changed
FROM folder_holders
JOIN (SELECT * REPLACE (lower(col_name) AS col_name) FROM served_columns) USING (run_id)
JOIN refresh_shared_lookup USING (tpid, eapid, table_name, key_cols, col_name)
GROUP BY ALL
