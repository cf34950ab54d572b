-- Exact quartiles per year, scope and metric.
SELECT fiscal_year, scope, industry, metric, count(*) AS companies,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75
FROM {scoped_metric_values}
GROUP BY ALL
