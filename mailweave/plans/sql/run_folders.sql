-- Uses: validate_run_requests, launch_dates
WITH placed AS (
    SELECT run_id, submitted_at, launch_date,
           'Environment_' || env_type || '/Job_' || job_type
               || CASE job_type WHEN 'test' THEN '/Test_' || test_type ELSE '' END
               || '/' || launch_date::VARCHAR || '/' || locale_name || '/' || cpgn_type AS folder
    FROM run_requests
    JOIN validate_run_requests USING (run_id)
    JOIN launch_dates USING (run_id)
    WHERE status = 'valid'
)
SELECT run_id, launch_date, folder,
       row_number() OVER (PARTITION BY folder ORDER BY submitted_at, run_id) AS attempt_no,
       count(*) OVER (PARTITION BY folder) AS attempt_count
FROM placed
