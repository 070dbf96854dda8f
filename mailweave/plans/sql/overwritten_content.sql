-- Uses: offer_rows
WITH cells AS (
    SELECT *,
           unnest(['hotel_name', 'headline', 'description', 'image_url', 'price']) AS col_name,
           unnest([hotel_name, headline, description, image_url, price::VARCHAR]) AS cell
    FROM offer_rows
)
SELECT tpid, eapid, hotel_id, locale, col_name,
       w.row_id AS winner_row_id,
       count(*) AS differing_rows,
       count(*) FILTER (l.updated_at > w.updated_at) AS newer_rows,
       w.cell IS NULL AS lost_to_null
FROM cells w
JOIN cells l USING (tpid, eapid, hotel_id, locale, col_name)
WHERE w.wins AND l.cell IS DISTINCT FROM w.cell
GROUP BY ALL
