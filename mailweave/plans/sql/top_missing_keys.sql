-- Uses: traveler_content_join, served_columns
WITH missed AS (
    SELECT tpid, table_name, key_cols, lookup_key,
           count(DISTINCT recipient_id) AS recipients,
           count(DISTINCT run_id) AS run_count
    FROM traveler_content_join
    JOIN served_columns USING (run_id, content_id, col_name)
    WHERE NOT matched AND lookup_key IS NOT NULL
    GROUP BY ALL
)
SELECT tpid, table_name,
       row_number() OVER (
           PARTITION BY tpid, table_name ORDER BY recipients DESC, key_cols, lookup_key
       )::INT AS rank_no,
       key_cols, lookup_key, recipients, run_count
FROM missed
QUALIFY rank_no <= 20
