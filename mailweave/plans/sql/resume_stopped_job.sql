-- Uses: run_outcomes, content_lookup_job, job_audit_trail
SELECT run_id, outcome,
       (SELECT count(*) FROM content_lookup_job e WHERE e.run_id = r.run_id) AS stored_entries,
       (SELECT count(*) FROM job_audit_trail a WHERE a.run_id = r.run_id) AS audit_rows
FROM run_outcomes r
