SELECT tpid, eapid, hotel_id || lower(locale) AS lookup_key, row_id, hotel_name, headline,
       description, image_url, price, valid_until, count(*) OVER versions AS version_count
FROM hotel_content
WHERE tpid IS NOT NULL AND eapid IS NOT NULL
WINDOW versions AS (PARTITION BY tpid, eapid, hotel_id || lower(locale))
QUALIFY row_id = max(row_id) OVER versions
