-- The industry of the issuer with the most landed rows, by revenue, in its latest year and 2021.
WITH mart AS {mart_fundamentals_annual},
target AS (
    SELECT * FROM mart
    WHERE cik = (SELECT cik FROM company_facts GROUP BY cik ORDER BY count(*) DESC, cik LIMIT 1)
    ORDER BY fiscal_year DESC
    LIMIT 1
),
lists AS (
    SELECT 'latest' AS basis, industry, fiscal_year FROM target
    UNION ALL SELECT 'given', industry, 2021 FROM target
)
SELECT basis, row_number() OVER (PARTITION BY basis ORDER BY revenue DESC, ticker, cik) AS position,
    cik, ticker, name, fiscal_year, revenue, net_margin, roe, debt_to_equity
FROM lists JOIN mart USING (industry, fiscal_year)
