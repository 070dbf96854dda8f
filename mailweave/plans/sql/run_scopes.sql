-- Uses: active_var_defs
SELECT run_id, tpid, eapid, count(*) OVER (PARTITION BY run_id) AS pair_count
FROM (SELECT DISTINCT run_id, tpid, eapid FROM active_var_defs)
WHERE tpid IS NOT NULL AND eapid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY tpid, eapid) = 1
