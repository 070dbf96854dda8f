-- Uses: folder_holders, nested_content_maps
SELECT folder, content_id, col_name,
       count(lookup_key) AS key_count,
       count(lookup_key) FILTER (col_value IS NULL) AS null_values,
       coalesce(sum(length(lookup_key)), 0)::BIGINT AS key_chars,
       coalesce(sum(length(col_value)), 0)::BIGINT AS value_chars
FROM folder_holders
JOIN nested_content_maps USING (run_id)
GROUP BY ALL
