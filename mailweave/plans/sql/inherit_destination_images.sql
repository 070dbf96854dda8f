WITH RECURSIVE places AS (
    SELECT tpid, eapid, lower(locale) AS locale, destination_id, parent_id, hero_url
    FROM destination_content
    WHERE tpid IS NOT NULL AND eapid IS NOT NULL AND locale IS NOT NULL
      AND destination_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY tpid, eapid, lower(locale), destination_id)
), walk AS (
    SELECT *, [destination_id] AS visited FROM places
    UNION ALL
    SELECT w.tpid, w.eapid, w.locale, w.destination_id, p.parent_id, p.hero_url,
           list_append(w.visited, p.destination_id)
    FROM walk w
    JOIN places p
      ON p.tpid = w.tpid AND p.eapid = w.eapid AND p.locale = w.locale
     AND p.destination_id = w.parent_id
    WHERE w.hero_url IS NULL AND NOT list_contains(w.visited, p.destination_id)
)
SELECT tpid, eapid, locale, destination_id, w.hero_url,
       w.visited[-1] AS source_destination_id,
       (len(w.visited) - 1)::INT AS hops
FROM places
LEFT JOIN (FROM walk WHERE hero_url IS NOT NULL) w USING (tpid, eapid, locale, destination_id)
