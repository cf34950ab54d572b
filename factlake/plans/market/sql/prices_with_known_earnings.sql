-- Each price with the latest annual dollar results known before its day.
WITH quotes AS (
    SELECT cik, price_date, p.ticker, close_price
    FROM {clean_prices} AS p JOIN {dim_company} AS c ON upper(c.ticker) = p.ticker
),
known AS (
    SELECT cik, price_date, fiscal_year,
        any_value(value) FILTER (standard_concept = 'net_income') AS net_income,
        any_value(value) FILTER (standard_concept = 'revenue') AS revenue
    FROM quotes JOIN {point_in_time_financials} USING (cik)
    WHERE fiscal_period = 'FY' AND unit = 'USD' AND known_from < price_date
        AND (known_to IS NULL OR known_to >= price_date)
    GROUP BY ALL
),
latest AS (
    SELECT * FROM known
    WHERE net_income IS NOT NULL
    QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY cik, price_date)
)
SELECT *, net_income / nullif(revenue, 0) AS net_margin
FROM quotes LEFT JOIN latest USING (cik, price_date)
