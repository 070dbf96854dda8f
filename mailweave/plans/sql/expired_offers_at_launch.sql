-- Uses: run_folders, run_scopes, offer_rows
SELECT run_id, launch_date,
       count(row_id) AS offer_count,
       count(row_id) FILTER (valid_until < launch_date) AS expired,
       count(row_id) FILTER (valid_until IS NULL) AS open_ended,
       min(valid_until) FILTER (valid_until >= launch_date) AS next_expiry
FROM run_folders
JOIN run_scopes USING (run_id)
LEFT JOIN (FROM offer_rows WHERE wins) USING (tpid, eapid)
GROUP BY run_id, launch_date
