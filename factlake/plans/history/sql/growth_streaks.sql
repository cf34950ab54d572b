-- Runs of at least three consecutive years of revenue growth.
WITH mart AS {mart_fundamentals_annual},
growth AS (
    SELECT y.cik, y.fiscal_year, y.revenue, b.revenue AS base,
        y.fiscal_year - row_number() OVER (PARTITION BY y.cik ORDER BY y.fiscal_year) AS run
    FROM mart AS y JOIN mart AS b ON b.cik = y.cik AND b.fiscal_year = y.fiscal_year - 1
    WHERE b.revenue > 0 AND y.revenue > b.revenue
)
SELECT cik, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year, count(*)::INT AS years,
    arg_min(base, fiscal_year) AS base_revenue, arg_max(revenue, fiscal_year) AS last_revenue,
    pow(last_revenue / base_revenue, 1 / years) - 1 AS cagr
FROM growth
GROUP BY cik, run
HAVING count(*) >= 3
