-- Uses: content_rows, winning_entries
SELECT table_name, tpid, eapid, count(*) AS row_count, count(shown) AS shown_rows
FROM content_rows
LEFT JOIN (SELECT DISTINCT table_name, row_id, true AS shown FROM winning_entries)
    USING (table_name, row_id)
WHERE tpid IS NOT NULL AND eapid IS NOT NULL
GROUP BY table_name, tpid, eapid
