SELECT run_id, 'backup' AS def_source, * EXCLUDE (run_id)
FROM var_defs_backup
WHERE run_id IN (SELECT run_id FROM run_flags WHERE flag = '1')
UNION ALL
SELECT run_id, 'live', * EXCLUDE (run_id)
FROM var_defs
WHERE run_id IN (SELECT run_id FROM run_flags)
  AND run_id NOT IN (SELECT run_id FROM run_flags WHERE flag = '1')
