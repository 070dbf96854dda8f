-- Uses: run_scopes
SELECT tpid, eapid,
       count(*) FILTER (origin = 'run') AS run_count,
       count(*) FILTER (origin = 'hotel') AS hotel_rows,
       count(*) FILTER (origin = 'destination') AS destination_rows,
       count(*) FILTER (origin = 'loyalty') AS loyalty_rows,
       CASE WHEN run_count = 0 THEN 'unused'
            WHEN least(hotel_rows, destination_rows, loyalty_rows) = 0 THEN 'incomplete'
            ELSE 'covered' END AS coverage
FROM (
    SELECT tpid, eapid, 'run' AS origin FROM run_scopes
    UNION ALL SELECT tpid, eapid, 'hotel' FROM hotel_content
    UNION ALL SELECT tpid, eapid, 'destination' FROM destination_content
    UNION ALL SELECT tpid, eapid, 'loyalty' FROM config_loyalty
)
WHERE tpid IS NOT NULL AND eapid IS NOT NULL
GROUP BY tpid, eapid
