-- Uses: run_scopes, offer_rows
SELECT recipient_id, run_id, row_id, hotel_name, image_url, price
FROM (SELECT DISTINCT recipient_id, run_id, hotel_id, lower(locale) AS locale FROM travelers)
LEFT JOIN run_scopes USING (run_id)
LEFT JOIN (FROM offer_rows WHERE wins) USING (tpid, eapid, hotel_id, locale)
