SELECT attempt_id,
       CASE WHEN ends_with(log_table, '_backup') THEN 'backup'
            WHEN ends_with(log_table, '_lts') THEN 'test'
            ELSE 'prod' END AS run_mode,
       count(*) FILTER (starts_with(log_table, 'details')) AS detail_rows,
       count(*) FILTER (starts_with(log_table, 'central')) AS central_rows,
       CASE WHEN central_rows = 0 THEN 'missing_central'
            WHEN detail_rows = 0 THEN 'missing_detail'
            ELSE 'count_mismatch' END AS finding
FROM audit_log
WHERE status = 'run_failed' AND regexp_full_match(log_table, '(details|central)_log(_lts|_backup)?')
GROUP BY attempt_id, run_mode
HAVING detail_rows <> central_rows
