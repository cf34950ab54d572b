-- Each authoritative fact with the close on its period's last day.
SELECT cik, fiscal_year, fiscal_period, standard_concept, value, period_end,
    upper(c.ticker) AS ticker, close_price
FROM {ranked_facts} AS f
LEFT JOIN {dim_company} AS c USING (cik)
LEFT JOIN {clean_prices} AS p ON p.ticker = upper(c.ticker) AND price_date = period_end
WHERE place = 1
