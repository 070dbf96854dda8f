-- Uses: traveler_content_join
SELECT run_id, content_id, col_name, lookup_key, col_value,
       count(DISTINCT recipient_id) AS recipients
FROM traveler_content_join
WHERE matched
GROUP BY ALL
