-- The Kolmogorov-Smirnov distance between each year's values and those of the year before.
WITH known AS (SELECT metric, fiscal_year, value FROM {metric_values} WHERE value IS NOT NULL),
samples AS (
    SELECT *, true AS is_later FROM known
    UNION ALL SELECT metric, fiscal_year + 1, value, false FROM known
),
shares AS (
    SELECT metric, fiscal_year,
        count(*) FILTER (is_later) OVER both_years AS companies,
        count(*) FILTER (NOT is_later) OVER both_years AS previous_companies,
        count(*) FILTER (is_later) OVER at_most / companies AS share,
        count(*) FILTER (NOT is_later) OVER at_most / previous_companies AS previous_share
    FROM samples
    WINDOW both_years AS (PARTITION BY metric, fiscal_year),
        at_most AS (PARTITION BY metric, fiscal_year ORDER BY value)
)
SELECT metric, fiscal_year, companies, previous_companies,
    max(abs(share - previous_share)) AS distance
FROM shares
WHERE companies > 0 AND previous_companies > 0
GROUP BY ALL
