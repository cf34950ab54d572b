-- The fifty company-years with the highest revenue.
SELECT row_number() OVER (ORDER BY revenue DESC, ticker, fiscal_year, cik)::INT AS position,
    * EXCLUDE (company_key, total_assets, total_equity, total_liabilities, roa),
    revenue AS rank_metric
FROM {mart_fundamentals_annual}
WHERE revenue IS NOT NULL
QUALIFY position <= 50
