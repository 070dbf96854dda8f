-- Uses: winning_entries
SELECT DISTINCT tpid, eapid, table_name, key_cols, lower(col_name) AS col_name, lookup_key,
       col_value, row_id
FROM winning_entries
