-- Each load's rows per taxonomy against the twelve loads before it.
WITH counts AS (SELECT loaded_at, taxonomy, count(*) AS n FROM company_facts GROUP BY ALL),
grid AS (
    SELECT loaded_at, unnest((SELECT list(DISTINCT taxonomy) FROM counts)) AS taxonomy
    FROM (SELECT DISTINCT loaded_at FROM counts)
),
filled AS (
    SELECT loaded_at, taxonomy, coalesce(n, 0) AS row_count
    FROM grid LEFT JOIN counts USING (loaded_at, taxonomy)
)
SELECT *,
    if(count(*) OVER earlier = 12, avg(row_count) OVER earlier, NULL) AS baseline_mean,
    if(count(*) OVER earlier = 12, stddev_samp(row_count) OVER earlier, NULL) AS baseline_stddev,
    (row_count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
    (abs(z_score) > 3) IS TRUE AS anomalous
FROM filled
WINDOW earlier AS (
    PARTITION BY taxonomy ORDER BY loaded_at ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
