SELECT run_id,
       (submitted_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS pacific_time,
       pacific_time::DATE AS pacific_date,
       ((submitted_at AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Kolkata')::DATE AS india_date,
       CASE WHEN job_type = 'prod' AND hour(pacific_time) >= 21 THEN india_date
            WHEN job_type = 'prod' THEN pacific_date
            WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND run_date >= '0001'
                THEN try_cast(run_date AS DATE)
       END AS launch_date
FROM run_requests
