SELECT attempt_id,
       min(source_id) AS source_id,
       CASE WHEN bool_or(ends_with(log_table, '_backup')) THEN 'backup'
            WHEN bool_or(ends_with(log_table, '_lts')) THEN 'test'
            ELSE 'prod' END AS run_mode,
       min(start_date) AS began_at,
       max(end_date) AS ended_at,
       CASE WHEN bool_or(is_complete = 0) THEN 'failed'
            WHEN bool_or(status = 'ended') THEN 'ok'
            ELSE 'unfinished' END AS outcome,
       count(DISTINCT status) FILTER (is_complete = 1) AS steps_done,
       first(error_message ORDER BY end_date, log_id) FILTER (status = 'step_failed') AS first_error
FROM audit_log
GROUP BY attempt_id
