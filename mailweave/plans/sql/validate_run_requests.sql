-- Uses: run_process_config, launch_dates
SELECT run_id,
       CASE WHEN locale_name IS NULL OR NOT contains(locale_name, '_') THEN 'bad_locale'
            WHEN candidate_count = 0 THEN 'no_config'
            WHEN coalesce(job_type, '') NOT IN ('prod', 'test') THEN 'bad_job_type'
            WHEN coalesce(env_type, '') NOT IN ('prod', 'test') THEN 'bad_env_type'
            WHEN coalesce(cpgn_type, '') NOT IN ('loyalty', 'marketing') THEN 'bad_cpgn_type'
            WHEN job_type = 'prod' THEN 'valid'
            WHEN coalesce(test_type, '') NOT IN ('MANUAL', 'AUTOTEST', 'BACKUP')
                THEN 'bad_test_type'
            WHEN launch_date IS NULL THEN 'bad_run_date'
            ELSE 'valid'
       END AS status,
       CASE WHEN status = 'valid' AND job_type = 'test' AND test_type = 'MANUAL'
            THEN r.campaign_id END AS campaign_id,
       CASE WHEN status = 'valid' AND job_type = 'test' AND test_type IN ('MANUAL', 'AUTOTEST')
            THEN r.email_address END AS email_address
FROM run_requests r
JOIN run_process_config USING (run_id)
JOIN launch_dates USING (run_id)
