SELECT attempt_id,
       first(source_id ORDER BY start_date, log_id) FILTER (status = 'started') AS source_id,
       min(start_date) FILTER (status = 'started') AS began_at,
       min(end_date) FILTER (status IN ('ended', 'run_failed')) AS closed_at
FROM audit_log
GROUP BY attempt_id
HAVING began_at IS NOT NULL AND (closed_at IS NULL OR closed_at > began_at + INTERVAL 30 MINUTE)
