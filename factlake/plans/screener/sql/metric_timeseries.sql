-- Every company's points for every metric.
SELECT cik, metric, fiscal_year,
    row_number() OVER (PARTITION BY cik, metric ORDER BY fiscal_year)::INT AS point_no, value
FROM {metric_values}
