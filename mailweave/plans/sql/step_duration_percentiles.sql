WITH steps AS (
    SELECT *
    FROM audit_log
    WHERE log_table = 'details_log' AND is_complete = 1
    QUALIFY log_id = min(log_id) OVER (PARTITION BY attempt_id, status)
), sorted AS (
    SELECT source_id, status, count(*) AS step_count,
           list_sort(list((epoch_us(end_date) - epoch_us(start_date)) // 1000)) AS durations
    FROM steps
    WHERE end_date >= start_date
    GROUP BY ALL
)
SELECT source_id, status, step_count,
       durations[(50 * step_count + 99) // 100] AS p50_ms,
       durations[(95 * step_count + 99) // 100] AS p95_ms,
       durations[-1] AS max_ms
FROM sorted
