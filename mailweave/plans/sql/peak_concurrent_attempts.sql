-- Uses: audit_attempt_summary
WITH days AS (
    SELECT *, unnest(range(began_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS midnight
    FROM audit_attempt_summary
    WHERE ended_at > began_at
), moments AS (
    SELECT midnight, greatest(began_at, midnight) AS moment, count(*) AS starts
    FROM days
    GROUP BY ALL
), loads AS (
    SELECT midnight, moment, starts, count(*) AS active
    FROM moments
    JOIN days USING (midnight)
    WHERE began_at <= moment AND moment < ended_at
    GROUP BY ALL
)
SELECT midnight::DATE AS log_day,
       sum(starts)::BIGINT AS attempts,
       max(active) AS peak,
       first(moment ORDER BY active DESC, moment) AS peak_at
FROM loads
GROUP BY midnight
