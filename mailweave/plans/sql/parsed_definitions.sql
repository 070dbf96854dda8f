-- Uses: active_var_defs, parsed_wordings
SELECT d.*, w.* EXCLUDE (var_source, var_structure)
FROM active_var_defs d
JOIN parsed_wordings w
  ON w.var_source IS NOT DISTINCT FROM d.var_source
 AND w.var_structure IS NOT DISTINCT FROM d.var_structure
