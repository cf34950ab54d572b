-- Per company and metric: its chart's points, the latest of them, and its place among its peers.
WITH mart AS {mart_fundamentals_annual},
labels(metric, label) AS (
    VALUES ('revenue', 'Revenue'), ('net_income', 'Net income'), ('total_assets', 'Total assets'),
        ('total_equity', 'Total equity'), ('total_liabilities', 'Total liabilities'),
        ('net_margin', 'Net margin'), ('roa', 'Return on assets'), ('roe', 'Return on equity'),
        ('debt_to_equity', 'Debt / equity'), ('revenue_growth_yoy', 'Revenue growth YoY')
),
charts AS (
    SELECT cik, metric, count(*) AS points, max(fiscal_year) AS latest_year,
        arg_max(value, fiscal_year) AS latest_value
    FROM {metric_timeseries} WHERE value IS NOT NULL GROUP BY cik, metric
),
places AS (
    SELECT cik, count(*) OVER list AS peers,
        row_number() OVER (list ORDER BY revenue DESC, ticker, cik) AS peer_position
    FROM mart WHERE industry IS NOT NULL
    WINDOW list AS (PARTITION BY industry, fiscal_year)
    QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY cik)
)
SELECT cik, metric, label, ticker, name, coalesce(points, 0) AS points, latest_year, latest_value,
    coalesce(peers, 0) AS peers, peer_position
FROM {dim_company} AS companies CROSS JOIN labels
LEFT JOIN charts USING (cik, metric) LEFT JOIN places USING (cik)
