-- Uses: recipient_keys, winning_entries
SELECT DISTINCT recipient_id, run_id, content_id,
       array_to_string(asked_pieces, '|') AS asked_for,
       array_to_string(key_pieces, '|') AS shown,
       row_id
FROM recipient_keys
JOIN winning_entries USING (run_id, content_id, col_name, lookup_key)
WHERE asked_pieces <> key_pieces
