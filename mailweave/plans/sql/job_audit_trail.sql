-- Uses: run_outcomes, run_process_config, launch_dates
WITH runs AS (
    SELECT run_id, outcome,
           ['step_failed', 'run_failed', 'run_failed'] AS failure,
           CASE outcome
               WHEN 'ok'
                   THEN ['started', 'parameters_ok', 'imported', 'complete', 'finished', 'ended']
               WHEN 'missing_column' THEN ['started', 'parameters_ok', 'imported'] || failure
               WHEN 'bad_parameters' THEN failure
               ELSE ['started', 'parameters_ok'] || failure
           END AS statuses
    FROM run_outcomes
), events AS (
    SELECT *, unnest(statuses) AS status, generate_subscripts(statuses, 1)::INT AS seq FROM runs
)
SELECT run_id, seq,
       CASE WHEN status = 'run_failed' AND seq = len(statuses) THEN 'central_log'
            ELSE 'details_log' END
           || CASE WHEN job_type = 'prod' THEN ''
                   WHEN test_type = 'BACKUP' THEN '_backup'
                   ELSE '_lts' END AS log_table,
       process_name AS source_name,
       process_id AS source_id,
       (status NOT IN ('step_failed', 'run_failed'))::INT AS is_complete,
       status,
       pacific_time AS start_date,
       CASE status WHEN 'step_failed' THEN outcome WHEN 'run_failed' THEN 'Error' ELSE ' ' END
           AS error_message
FROM events
JOIN run_requests USING (run_id)
JOIN run_process_config USING (run_id)
JOIN launch_dates USING (run_id)
WHERE job_type IN ('prod', 'test')
