-- Uses: traveler_content_join
SELECT run_id, content_id,
       count(*) AS recipients,
       count(*) FILTER (lookup_key IS NULL) AS null_keys,
       count(*) FILTER (matched) AS hits,
       count(*) FILTER (lookup_key IS NOT NULL AND NOT matched) AS misses,
       hits / recipients AS hit_rate
FROM (SELECT DISTINCT * EXCLUDE (col_name, col_value) FROM traveler_content_join)
GROUP BY run_id, content_id
