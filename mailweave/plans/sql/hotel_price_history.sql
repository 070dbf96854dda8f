-- Uses: offer_rows
WITH edits AS (
    SELECT *
    FROM offer_rows
    QUALIFY row_id = max(row_id) OVER (PARTITION BY tpid, eapid, hotel_id, locale, updated_at)
), new_prices AS (
    SELECT *
    FROM edits
    WINDOW offer AS (PARTITION BY tpid, eapid, hotel_id, locale ORDER BY updated_at)
    QUALIFY row_number() OVER offer = 1 OR price IS DISTINCT FROM lag(price) OVER offer
)
SELECT tpid, eapid, hotel_id, locale, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY tpid, eapid, hotel_id, locale ORDER BY updated_at)
           AS valid_to,
       price
FROM new_prices
