WITH placed AS (
    SELECT *, unnest([time_bucket(INTERVAL 6 HOUR, end_date) - to_hours(h) FOR h IN [0, 6, 12, 18]])
              AS window_start
    FROM audit_log
)
SELECT source_id, window_start,
       count(DISTINCT attempt_id) AS attempts,
       count(DISTINCT attempt_id) FILTER (is_complete = 0) AS failed_attempts
FROM placed
GROUP BY ALL
HAVING failed_attempts > 0
