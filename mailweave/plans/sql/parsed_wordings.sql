-- Every distinct source and template, with its entries, content markers, spec and status.
SELECT var_source, var_structure,
       string_split(string_split(var_source, '|')[2], ';') AS entries,
       [m FOR m IN regexp_extract_all(var_structure, '(?s)%%(.*?)%%', 1)
          IF string_split(m, '.')[1] <> 'traveler'] AS markers,
       [string_split(e, '.')[2] FOR e IN entries IF string_split(e, '.')[2] <> ''] AS key_names,
       [string_split(m, '.')[2] FOR m IN markers IF string_split(m, '.')[2] <> ''] AS shown_names,
       string_split(entries[1], '.')[1] AS table_name,
       array_to_string(key_names, '##') AS key_cols,
       array_to_string(list_sort(list_distinct(shown_names)), '##') AS content_cols,
       CASE WHEN var_source IS NULL THEN 'skip:no_source'
            WHEN NOT contains(var_source, '|') THEN 'skip:no_table_ref'
            WHEN false IN [contains(e, '.') FOR e IN entries] THEN 'reject:key_without_dot'
            WHEN table_name = '' THEN 'reject:empty_table_name'
            WHEN var_structure IS NULL THEN 'reject:null_template'
            WHEN false IN [contains(m, '.') FOR m IN markers] THEN 'reject:token_without_dot'
            WHEN len(key_names) = 0 THEN 'skip:empty_keys'
            WHEN len(shown_names) = 0 THEN 'skip:no_content_cols'
            ELSE 'valid'
       END AS status
FROM (
    SELECT var_source, var_structure FROM var_defs
    UNION
    SELECT var_source, var_structure FROM var_defs_backup
)
