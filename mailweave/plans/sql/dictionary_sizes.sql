-- Uses: run_scopes, served_columns, module_lookup
WITH specs AS (
    SELECT run_id, content_id,
           count(col_name) AS entries,
           sum(coalesce(strlen(lookup_key), 0) + coalesce(strlen(col_value), 0)) AS bytes
    FROM (SELECT DISTINCT run_id, content_id FROM served_columns)
    LEFT JOIN module_lookup USING (run_id, content_id)
    GROUP BY ALL
)
SELECT run_id,
       count(content_id) AS served_specs,
       count(*) FILTER (entries = 0) AS empty_specs,
       coalesce(sum(entries), 0)::BIGINT AS entry_count,
       coalesce(sum(bytes), 0)::BIGINT AS text_bytes,
       first(content_id ORDER BY bytes DESC, content_id) FILTER (entries > 0) AS largest_content_id
FROM run_scopes
LEFT JOIN specs USING (run_id)
GROUP BY run_id
