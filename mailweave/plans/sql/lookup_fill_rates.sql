-- Uses: served_columns, shared_lookup
SELECT tpid, eapid, table_name, key_cols, col_name,
       count(lookup_key) AS key_count,
       count(lookup_key) FILTER (col_value IS NULL) AS null_values,
       count(lookup_key) FILTER (replace(col_value, ' ', '') = '') AS blank_values,
       (key_count - null_values - blank_values) / nullif(key_count, 0) AS fill_rate
FROM (
    SELECT DISTINCT tpid, eapid, table_name, key_cols, lower(col_name) AS col_name
    FROM served_columns
)
LEFT JOIN shared_lookup USING (tpid, eapid, table_name, key_cols, col_name)
GROUP BY tpid, eapid, table_name, key_cols, col_name
