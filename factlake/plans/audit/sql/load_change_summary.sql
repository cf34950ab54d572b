-- What each load did, judged by each fact's version in the nearest earlier load.
WITH versions AS (
    SELECT *, count(*) OVER (PARTITION BY loaded_at) AS landed_rows
    FROM {identified_facts}
    QUALIFY row_number() OVER (
        PARTITION BY fact_id, loaded_at ORDER BY filed DESC, value DESC, fy DESC, form DESC) = 1
),
compared AS (
    SELECT v.loaded_at, v.landed_rows, e.fact_id IS NULL AS is_new,
        (v.value, v.fy, v.form, v.filed) IS DISTINCT FROM (e.value, e.fy, e.form, e.filed)
            AS differs,
        v.fy IS DISTINCT FROM e.fy AS moved
    FROM versions AS v
    ASOF LEFT JOIN versions AS e ON e.fact_id = v.fact_id AND e.loaded_at < v.loaded_at
)
SELECT loaded_at, landed_rows, landed_rows - count(*) AS duplicates,
    count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new AND differs) AS updated,
    count(*) FILTER (NOT differs) AS unchanged, count(*) FILTER (NOT is_new AND moved) AS moved_year
FROM compared
GROUP BY loaded_at, landed_rows
