-- Uses: folder_holders, module_lookup
SELECT folder, run_id,
       (SELECT count(*) FROM module_lookup e WHERE e.run_id = h.run_id) AS entry_count,
       ok_runs
FROM folder_holders h
