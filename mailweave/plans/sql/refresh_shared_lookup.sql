-- Uses: shared_lookup, served_columns, merged_hotel_rows
WITH wanted AS (
    SELECT DISTINCT tpid, eapid, table_name, key_cols, lower(col_name) AS col_name
    FROM served_columns
), candidates AS (
    SELECT w.*,
           list_reduce([texts[k] FOR k IN string_split(key_cols, '##')], lambda a, b: a || b)
               AS lookup_key,
           texts[col_name] AS col_value, row_id
    FROM wanted w
    JOIN merged_hotel_rows USING (table_name, tpid, eapid)
), both_states AS (
    SELECT *, false AS is_new FROM shared_lookup WHERE table_name = 'hotel_content'
    UNION ALL
    SELECT *, true
    FROM candidates
    QUALIFY row_id = max(row_id) OVER (PARTITION BY tpid, eapid, key_cols, col_name, lookup_key)
)
SELECT tpid, eapid, table_name, key_cols, col_name, lookup_key,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_new) THEN 'added' ELSE 'removed' END
           AS change_kind,
       max(col_value) FILTER (NOT is_new) AS old_value,
       max(col_value) FILTER (is_new) AS new_value
FROM both_states
GROUP BY ALL
HAVING count(*) = 1 OR old_value IS DISTINCT FROM new_value
