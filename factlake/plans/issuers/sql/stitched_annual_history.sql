-- One annual series per surviving issuer, continued into the past by its predecessors.
WITH years AS (
    SELECT coalesce(final_cik, cik) AS cik, fiscal_year, m.cik AS filed_by_cik,
        revenue, net_income, total_assets, total_equity, total_liabilities
    FROM {mart_fundamentals_annual} AS m LEFT JOIN {issuer_succession_chains} AS c USING (cik)
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(final_cik, m.cik), fiscal_year ORDER BY hops, m.cik) = 1
)
SELECT *,
    (revenue - lag(revenue) OVER earlier) / nullif(lag(revenue) OVER earlier, 0)
        AS revenue_growth_yoy
FROM years
WINDOW earlier AS (PARTITION BY cik ORDER BY fiscal_year)
