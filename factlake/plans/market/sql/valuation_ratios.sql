-- Market value and price multiples of each company-year.
WITH share_facts AS (
    SELECT cik, fy AS fiscal_year, value AS shares, end_date
    FROM {upsert_facts}
    WHERE fp = 'FY' AND taxonomy = 'dei' AND raw_tag = 'CommonSharesInIssue' AND unit = 'shares'
        AND end_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cik, fy ORDER BY filed DESC, accn DESC, end_date DESC, value DESC) = 1
),
units AS (
    PIVOT (SELECT * FROM {ranked_facts} WHERE place = 1 AND fiscal_period = 'FY')
    ON standard_concept IN ('revenue', 'net_income', 'total_equity')
    USING any_value(unit)
    GROUP BY cik, fiscal_year
)
SELECT cik, fiscal_year, shares, price_date, close_price, shares * close_price AS market_cap,
    if(units.net_income = 'USD', market_cap / nullif(m.net_income, 0), NULL) AS price_to_earnings,
    if(units.revenue = 'USD', market_cap / nullif(m.revenue, 0), NULL) AS price_to_sales,
    if(units.total_equity = 'USD', market_cap / nullif(m.total_equity, 0), NULL) AS price_to_book
FROM {mart_fundamentals_annual} AS m
JOIN units USING (cik, fiscal_year)
LEFT JOIN share_facts USING (cik, fiscal_year)
LEFT JOIN {clean_prices} AS p
    ON p.ticker = upper(m.ticker) AND price_date BETWEEN end_date - 7 AND end_date
QUALIFY row_number() OVER (PARTITION BY cik, fiscal_year ORDER BY price_date DESC) = 1
