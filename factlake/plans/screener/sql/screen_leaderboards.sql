-- The top 25 of every metric, year and scope.
SELECT metric, fiscal_year, scope, industry,
    row_number() OVER (PARTITION BY metric, fiscal_year, scope, industry
        ORDER BY value DESC, ticker, cik)::INT AS position,
    cik, ticker, name, value AS rank_metric
FROM {scoped_metric_values}
QUALIFY position <= 25
