-- Uses: audit_attempt_summary
WITH located AS (
    SELECT coalesce(p.locale, 'unknown') AS locale,
           date_trunc('month', began_at)::DATE AS month_start,
           outcome
    FROM audit_attempt_summary a
    LEFT JOIN process_config p ON p.id = a.source_id
)
SELECT CASE grouping(locale, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'locale' ELSE 'all' END
           AS grain,
       locale, month_start,
       count(*) AS attempts,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'unfinished') AS unfinished,
       failed / attempts AS failure_rate
FROM located
GROUP BY ROLLUP (locale, month_start)
HAVING attempts > 0
