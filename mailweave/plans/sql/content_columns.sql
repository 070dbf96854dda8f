SELECT 'hotel_content' AS table_name, column_name, column_type FROM (DESCRIBE hotel_content)
UNION ALL
SELECT 'destination_content', column_name, column_type FROM (DESCRIBE destination_content)
UNION ALL
SELECT 'config_loyalty', column_name, column_type FROM (DESCRIBE config_loyalty)
