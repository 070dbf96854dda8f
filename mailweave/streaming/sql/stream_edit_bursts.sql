WITH gaps AS (
    SELECT *, updated_at > lag(updated_at) OVER timeline + INTERVAL 30 MINUTE AS after_gap
    FROM (SELECT DISTINCT * FROM hotel_changes)
    WHERE op IN ('upsert', 'delete') AND tpid IS NOT NULL AND eapid IS NOT NULL
    WINDOW timeline AS (PARTITION BY tpid, eapid ORDER BY updated_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER timeline AS burst_no
    FROM gaps
    WINDOW timeline AS (PARTITION BY tpid, eapid ORDER BY updated_at)
)
SELECT tpid, eapid,
       min(updated_at) AS first_at,
       max(updated_at) AS last_at,
       count(*) AS change_count,
       count(*) FILTER (op = 'delete') AS delete_count,
       count(DISTINCT row_id) AS rows_touched
FROM numbered
GROUP BY tpid, eapid, burst_no
