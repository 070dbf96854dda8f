WITH live AS (
    SELECT run_id, module_id, var_position,
           list(DISTINCT {source: var_source, template: var_structure}) AS wordings
    FROM var_defs
    WHERE run_id IN (SELECT run_id FROM var_defs_backup)
    GROUP BY ALL
), backup AS (
    SELECT run_id, module_id, var_position,
           list(DISTINCT {source: var_source, template: var_structure}) AS wordings
    FROM var_defs_backup
    WHERE run_id IN (SELECT run_id FROM var_defs)
    GROUP BY ALL
), compared AS (
    SELECT run_id, module_id, var_position,
           coalesce(len(l.wordings), 0) AS in_live,
           coalesce(len(b.wordings), 0) AS in_backup,
           len(list_distinct(list_concat(l.wordings, b.wordings))) AS in_either
    FROM live l
    FULL JOIN backup b USING (run_id, module_id, var_position)
)
SELECT run_id, module_id, var_position,
       CASE WHEN in_live = 0 THEN 'added' WHEN in_backup = 0 THEN 'removed' ELSE 'changed' END
           AS change_kind,
       in_either - in_backup AS live_only,
       in_either - in_live AS backup_only
FROM compared
WHERE live_only + backup_only > 0
