WITH locales AS (
    SELECT 'hotel_content' AS table_name, lower(locale) AS locale FROM hotel_content
    UNION ALL SELECT 'destination_content', lower(locale) FROM destination_content
    UNION ALL SELECT 'config_loyalty', lower(locale) FROM config_loyalty
    UNION ALL SELECT 'travelers', lower(locale) FROM travelers
)
SELECT table_name, locale, count(*) AS row_count,
       if(regexp_full_match(locale, ' *[a-z]{2,3}[-_][a-z]{2} *'),
          replace(trim(locale), '-', '_'), NULL) AS suggestion
FROM locales
WHERE locale IS NULL OR NOT regexp_full_match(locale, '[a-z]{2,3}_[a-z]{2}')
GROUP BY table_name, locale
