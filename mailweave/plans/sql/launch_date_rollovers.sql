-- Uses: launch_dates
SELECT run_id, launch_date, pacific_date AS date_without_rollover
FROM launch_dates
JOIN run_requests USING (run_id)
WHERE job_type = 'prod' AND launch_date <> pacific_date
