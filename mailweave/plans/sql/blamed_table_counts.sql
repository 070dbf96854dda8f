WITH blamed AS (
    SELECT *, string_split(error_message, ':')[1] AS reason
    FROM audit_log
    WHERE status = 'step_failed'
      AND (starts_with(error_message, 'missing_table: ')
           OR starts_with(error_message, 'missing_column: '))
), named AS (
    SELECT *, unnest(string_split(substr(error_message, length(reason) + 3), '#')) AS table_name
    FROM blamed
)
SELECT reason, table_name,
       count(DISTINCT attempt_id) AS attempts,
       count(DISTINCT source_id) AS processes,
       min(end_date) AS first_seen,
       max(end_date) AS last_seen
FROM named
WHERE table_name <> ''
GROUP BY ALL
