-- Uses: run_scopes
WITH mailed AS (
    SELECT DISTINCT tpid, eapid,
           lower(string_split(locale_name, '_')[1] || '_' || string_split(locale_name, '_')[2])
               AS locale
    FROM run_requests
    JOIN run_scopes USING (run_id)
    WHERE contains(locale_name, '_')
)
SELECT tpid, eapid, m.locale, hotel_id, count(DISTINCT lower(h.locale)) AS other_locales
FROM mailed m
JOIN hotel_content h USING (tpid, eapid)
WHERE hotel_id IS NOT NULL
GROUP BY tpid, eapid, m.locale, hotel_id
HAVING count(*) FILTER (lower(h.locale) = m.locale) = 0
