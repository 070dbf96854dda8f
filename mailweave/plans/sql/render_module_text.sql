-- Uses: parsed_definitions, recipient_rows, traveler_content_join
WITH chosen AS (
    SELECT run_id, campaign_id, module_id, var_position,
           CASE WHEN status = 'valid'
                THEN module_id || table_name || replace(key_cols, '##', '') || var_position
           END AS content_id,
           string_split(var_structure, '%%') AS pieces
    FROM parsed_definitions
    WHERE var_structure IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, campaign_id, module_id, var_position
        ORDER BY var_structure, var_source NULLS LAST
    ) = 1
), numbered AS (
    SELECT * EXCLUDE (pieces), len(pieces) AS piece_count,
           unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM chosen
), described AS (
    SELECT *, place % 2 = 0 AND place < piece_count AS is_marker,
           string_split(piece, '.')[1] AS prefix,
           string_split(piece, '.')[2] AS col_name
    FROM numbered
), filled AS (
    SELECT recipient_id, module_id, var_position, place,
           CASE WHEN place % 2 = 1 THEN piece
                WHEN NOT is_marker THEN '%%' || piece
                WHEN prefix = 'traveler' THEN texts[lower(col_name)]
                ELSE col_value END AS text
    FROM recipient_rows
    JOIN described USING (run_id, campaign_id)
    LEFT JOIN traveler_content_join USING (recipient_id, content_id, col_name)
)
SELECT recipient_id, module_id, var_position,
       string_agg(text, '' ORDER BY place) AS rendered,
       (count(*) - count(text))::INT AS unresolved
FROM filled
GROUP BY ALL
