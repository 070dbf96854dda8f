WITH keyed AS (
    SELECT *, origin_id::VARCHAR || destination_id::VARCHAR || lower(locale) AS lookup_key
    FROM destination_content
    WHERE tpid IS NOT NULL AND eapid IS NOT NULL AND lookup_key IS NOT NULL
), with_winner AS (
    SELECT *,
           first_value(origin_id) OVER latest AS winner_origin_id,
           first_value(destination_id) OVER latest AS winner_destination_id
    FROM keyed
    WINDOW latest AS (PARTITION BY tpid, eapid, lookup_key ORDER BY row_id DESC)
)
SELECT tpid, eapid, lookup_key,
       count(DISTINCT (origin_id, destination_id)) AS route_count,
       winner_origin_id, winner_destination_id,
       count(*) FILTER (origin_id <> winner_origin_id OR destination_id <> winner_destination_id)
           AS hidden_rows
FROM with_winner
GROUP BY ALL
HAVING route_count > 1
