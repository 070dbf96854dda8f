-- Uses: content_columns, content_cells
SELECT table_name, column_name AS col_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       max(length(cell)) FILTER (column_type = 'VARCHAR') AS max_chars
FROM content_columns
LEFT JOIN (SELECT table_name, column_name, cell, count(*) AS n FROM content_cells GROUP BY ALL)
    USING (table_name, column_name)
GROUP BY table_name, column_name
