-- The hotel rows with a complete key, their locale in lower case; `wins` marks the current one.
SELECT * REPLACE (lower(locale) AS locale),
       row_id = max(row_id) OVER (PARTITION BY tpid, eapid, hotel_id, lower(locale)) AS wins
FROM hotel_content
WHERE tpid IS NOT NULL AND eapid IS NOT NULL AND hotel_id IS NOT NULL AND locale IS NOT NULL
