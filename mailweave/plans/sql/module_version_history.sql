WITH states AS (
    SELECT module_id, run_id, submitted_at,
           list_sort(list(DISTINCT (var_position, var_source, var_structure)))
               AS state
    FROM var_defs
    JOIN run_requests USING (run_id)
    GROUP BY ALL
), marked AS (
    SELECT *, state IS DISTINCT FROM
              lag(state) OVER (PARTITION BY module_id ORDER BY submitted_at, run_id) AS is_new
    FROM states
), numbered AS (
    SELECT *, count(*) FILTER (is_new)
              OVER (PARTITION BY module_id ORDER BY submitted_at, run_id) AS version_no
    FROM marked
)
SELECT module_id, version_no,
       first(run_id ORDER BY submitted_at, run_id) AS first_run_id,
       min(submitted_at) AS valid_from,
       lead(min(submitted_at)) OVER (PARTITION BY module_id ORDER BY version_no) AS valid_to,
       count(*) AS run_count,
       max(len(state)) AS variable_count
FROM numbered
GROUP BY module_id, version_no
