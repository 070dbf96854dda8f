-- Uses: active_var_defs, parse_var_defs
WITH markers AS (
    SELECT *, unnest(regexp_extract_all(var_structure, '(?s)%%(.*?)%%', 1)) AS marker
    FROM active_var_defs
), named AS (
    SELECT run_id, module_id, var_position, 'key' AS col_role,
           unnest(string_split(key_cols, '##')) AS col_name
    FROM parse_var_defs
    UNION
    SELECT run_id, module_id, var_position, 'field', coalesce(string_split(marker, '.')[2], '')
    FROM markers
    WHERE string_split(marker, '.')[1] = 'traveler'
)
SELECT * FROM named
WHERE lower(col_name) NOT IN (SELECT lower(column_name) FROM (DESCRIBE travelers))
