-- Uses: merge_hotel_changes
SELECT tpid, eapid, hotel_id || lower(locale) AS lookup_key, row_id, hotel_name, headline, price
FROM merge_hotel_changes
WHERE tpid IS NOT NULL AND eapid IS NOT NULL AND lookup_key IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY tpid, eapid, lookup_key)
