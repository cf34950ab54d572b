-- Each value's rank and percentile within its industry, year and metric.
SELECT cik, fiscal_year, metric, industry, value, count(*) OVER peer_group AS peers,
    rank() OVER (peer_group ORDER BY value DESC) AS peer_rank,
    (rank() OVER (peer_group ORDER BY value) - 1) / nullif(peers - 1, 0) AS percentile
FROM {scoped_metric_values}
WHERE scope = 'industry'
WINDOW peer_group AS (PARTITION BY industry, fiscal_year, metric)
