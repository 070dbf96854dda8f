-- Uses: parsed_wordings
SELECT run_id, status, count(*) AS definitions, count(DISTINCT module_id) AS module_count
FROM (SELECT DISTINCT run_id, module_id, var_position, var_source, var_structure FROM var_defs) d
JOIN parsed_wordings w
  ON w.var_source IS NOT DISTINCT FROM d.var_source
 AND w.var_structure IS NOT DISTINCT FROM d.var_structure
GROUP BY ALL
