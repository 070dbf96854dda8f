-- Uses: run_outcomes, lookup_as_of_submission
WITH pairs AS (
    SELECT run_id,
           lag(run_id) OVER (
               PARTITION BY env_type, locale_name, cpgn_type ORDER BY submitted_at, run_id
           ) AS previous_run_id
    FROM run_requests
    JOIN run_outcomes USING (run_id)
    WHERE job_type = 'prod' AND outcome = 'ok'
    QUALIFY previous_run_id IS NOT NULL
), earlier AS (
    SELECT p.run_id, e.* EXCLUDE (run_id)
    FROM pairs p
    JOIN lookup_as_of_submission e ON e.run_id = p.previous_run_id
), compared AS (
    SELECT coalesce(n.run_id, o.run_id) AS run_id,
           CASE WHEN o.run_id IS NULL THEN 'added'
                WHEN n.run_id IS NULL THEN 'removed'
                WHEN n.col_value IS DISTINCT FROM o.col_value THEN 'changed'
                ELSE 'unchanged' END AS kind
    FROM lookup_as_of_submission n
    FULL JOIN earlier o
      ON o.run_id = n.run_id AND o.content_id = n.content_id AND o.col_name = n.col_name
     AND o.lookup_key IS NOT DISTINCT FROM n.lookup_key
)
SELECT run_id, previous_run_id,
       count(*) FILTER (kind = 'added') AS added,
       count(*) FILTER (kind = 'removed') AS removed,
       count(*) FILTER (kind = 'changed') AS changed,
       count(*) FILTER (kind = 'unchanged') AS unchanged
FROM pairs
LEFT JOIN compared USING (run_id)
GROUP BY ALL
