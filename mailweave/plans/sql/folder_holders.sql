-- The run that holds each published folder.
-- Uses: run_folders, run_outcomes
SELECT folder, arg_max(run_id, attempt_no) AS run_id, count(*) AS ok_runs
FROM run_folders
JOIN run_outcomes USING (run_id)
WHERE outcome = 'ok'
GROUP BY folder
