-- Uses: run_outcomes, run_scopes, run_folders, module_lookup
WITH heaviest AS (
    SELECT run_id
    FROM run_requests
    JOIN run_outcomes USING (run_id)
    JOIN run_scopes s USING (run_id)
    WHERE job_type = 'prod' AND outcome = 'ok'
    ORDER BY (SELECT count(*) FROM hotel_content h WHERE h.tpid = s.tpid AND h.eapid = s.eapid)
                 DESC,
             submitted_at DESC, run_id DESC
    LIMIT 1
)
SELECT folder, run_id, content_id, col_name, lookup_key, col_value
FROM heaviest
JOIN run_folders USING (run_id)
JOIN module_lookup USING (run_id)
