-- Uses: run_outcomes, active_var_defs, traveler_content_join
WITH holes AS (
    SELECT recipient_id,
           min(content_id) FILTER (NOT matched) AS first_missing,
           min(content_id) FILTER (coalesce(replace(col_value, ' ', ''), '') = '') AS first_empty
    FROM traveler_content_join
    GROUP BY ALL
)
SELECT recipient_id, run_id,
       CASE WHEN outcome IS DISTINCT FROM 'ok' THEN 'run_failed'
            WHEN c.campaign_id IS NULL THEN 'no_campaign'
            WHEN first_missing IS NOT NULL THEN 'missing_content'
            WHEN first_empty IS NOT NULL THEN 'empty_content'
            ELSE 'send' END AS decision,
       CASE decision WHEN 'missing_content' THEN first_missing
                     WHEN 'empty_content' THEN first_empty END AS first_content_id
FROM (SELECT DISTINCT recipient_id, run_id, campaign_id FROM travelers)
LEFT JOIN run_outcomes USING (run_id)
LEFT JOIN (SELECT DISTINCT run_id, campaign_id FROM active_var_defs) c USING (run_id, campaign_id)
LEFT JOIN holes USING (recipient_id)
