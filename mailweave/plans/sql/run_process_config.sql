WITH located AS (
    SELECT run_id,
           upper(string_split(locale_name, '_')[2]) AS country,
           string_split(locale_name, '_')[1] || '_' || country AS config_locale
    FROM run_requests
)
SELECT run_id, country, config_locale,
       count(p.id) AS candidate_count,
       min(p.id) AS process_id,
       first(p.process_name ORDER BY p.id) AS process_name
FROM located
LEFT JOIN process_config p ON p.locale = config_locale AND p.brand = 'Brand House'
GROUP BY run_id, country, config_locale
