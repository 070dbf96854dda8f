WITH templates AS (
    SELECT module_id, var_position, var_structure FROM var_defs
    UNION
    SELECT module_id, var_position, var_structure FROM var_defs_backup
), found AS (
    SELECT *, unnest(regexp_extract_all(var_structure, '(?s)%%(.*?)%%', 1)) AS marker
    FROM templates
)
SELECT module_id, marker,
       string_split(marker, '.')[1] AS prefix,
       string_split(marker, '.')[2] AS col_name,
       CASE WHEN prefix = 'traveler' THEN 'traveler'
            WHEN col_name IS NULL THEN 'malformed'
            ELSE 'content' END AS kind,
       count(*) AS occurrences,
       count(DISTINCT (var_position, var_structure)) AS template_count
FROM found
GROUP BY module_id, marker
