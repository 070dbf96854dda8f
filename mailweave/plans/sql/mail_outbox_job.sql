-- Uses: suppress_incomplete_recipients, folder_holders, validate_run_requests, render_module_text
SELECT recipient_id, run_id, recipients.campaign_id, folder,
       if(job_type = 'prod', email, options.email_address) AS to_address,
       coalesce(body, '') AS body, coalesce(unresolved, 0)::BIGINT AS unresolved
FROM (SELECT DISTINCT recipient_id, run_id, campaign_id, email FROM travelers) recipients
JOIN suppress_incomplete_recipients USING (recipient_id, run_id)
JOIN (SELECT run_id, folder FROM folder_holders) USING (run_id)
JOIN (SELECT run_id, campaign_id, email_address FROM validate_run_requests) options USING (run_id)
JOIN (SELECT run_id, job_type FROM run_requests) USING (run_id)
LEFT JOIN (
    SELECT recipient_id, sum(unresolved) AS unresolved,
           string_agg(rendered, chr(10) ORDER BY module_id, var_position) AS body
    FROM render_module_text
    GROUP BY recipient_id
) USING (recipient_id)
WHERE decision = 'send'
  AND (options.campaign_id IS NULL OR options.campaign_id = recipients.campaign_id)
  AND trim(to_address, ' ') <> ''
