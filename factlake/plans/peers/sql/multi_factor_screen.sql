-- Each year's 25 least sums of ranks on four factors.
WITH ranked AS (
    SELECT fiscal_year, cik, ticker, name,
        rank() OVER (same_year ORDER BY roe DESC) AS roe_rank,
        rank() OVER (same_year ORDER BY net_margin DESC) AS margin_rank,
        rank() OVER (same_year ORDER BY revenue_growth_yoy DESC) AS growth_rank,
        rank() OVER (same_year ORDER BY debt_to_equity) AS leverage_rank,
        roe_rank + margin_rank + growth_rank + leverage_rank AS score
    FROM {mart_fundamentals_annual}
    WHERE total_equity > 0 AND roe + net_margin + revenue_growth_yoy + debt_to_equity IS NOT NULL
    WINDOW same_year AS (PARTITION BY fiscal_year)
)
SELECT fiscal_year,
    row_number() OVER (PARTITION BY fiscal_year ORDER BY score, cik)::INT AS position,
    * EXCLUDE (fiscal_year)
FROM ranked
QUALIFY position <= 25
