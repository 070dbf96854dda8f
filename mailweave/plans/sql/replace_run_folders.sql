-- Uses: run_folders, run_outcomes, folder_holders, module_lookup
WITH holders AS (
    SELECT folder,
           CASE WHEN outcome = 'ok' THEN f.run_id END AS first_run_id,
           h.run_id AS final_run_id
    FROM run_folders f
    JOIN run_outcomes USING (run_id)
    LEFT JOIN folder_holders h USING (folder)
    WHERE attempt_no = 1
)
SELECT folder,
       first_run_id,
       (SELECT count(*) FROM module_lookup WHERE run_id = first_run_id) AS first_entries,
       final_run_id,
       (SELECT count(*) FROM module_lookup WHERE run_id = final_run_id) AS final_entries
FROM holders
