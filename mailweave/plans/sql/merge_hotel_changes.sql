WITH deciding AS (
    SELECT *
    FROM hotel_changes
    WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1
)
SELECT * FROM hotel_content WHERE row_id NOT IN (SELECT row_id FROM deciding)
UNION ALL
SELECT * EXCLUDE (change_id, op) FROM deciding WHERE op = 'upsert'
