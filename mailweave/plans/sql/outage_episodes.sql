-- Uses: audit_attempt_summary
WITH counted AS (
    SELECT *, count(*) FILTER (outcome = 'ok') OVER (
                  PARTITION BY source_id ORDER BY began_at DESC, attempt_id DESC
              ) AS successes_ahead
    FROM audit_attempt_summary
    WHERE run_mode = 'prod' AND outcome IN ('ok', 'failed')
)
SELECT source_id,
       first(attempt_id ORDER BY began_at, attempt_id) AS first_attempt_id,
       min(began_at) AS began_at,
       count(*) FILTER (outcome = 'failed') AS failed_attempts,
       max(ended_at) FILTER (outcome = 'ok') AS recovered_at
FROM counted
GROUP BY source_id, successes_ahead
HAVING failed_attempts > 0
