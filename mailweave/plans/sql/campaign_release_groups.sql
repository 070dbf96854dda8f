WITH RECURSIVE uses AS (
    SELECT campaign_id, module_id FROM var_defs
    UNION
    SELECT campaign_id, module_id FROM var_defs_backup
), links AS (
    SELECT DISTINCT a.campaign_id, b.campaign_id AS linked_id
    FROM uses a
    JOIN uses b USING (module_id)
), reached AS (
    SELECT campaign_id, campaign_id AS start_id FROM uses
    UNION
    SELECT linked_id, start_id
    FROM reached
    JOIN links USING (campaign_id)
    WHERE start_id < linked_id
), members AS (
    SELECT campaign_id, min(start_id) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_id,
           count(DISTINCT campaign_id) AS group_campaigns,
           count(DISTINCT module_id) AS group_modules
    FROM members
    JOIN uses USING (campaign_id)
    GROUP BY ALL
)
SELECT campaign_id, group_id, group_campaigns, group_modules
FROM members
JOIN sizes USING (group_id)
