-- Each authoritative value in dollars, at the latest median rate that filings imply for its unit.
WITH figures AS (
    SELECT cik, raw_tag, accession_number, period_start, period_end, unit, max(value) AS value
    FROM {facts_normalized} WHERE period_end IS NOT NULL AND value > 0 GROUP BY ALL
),
quoted AS (
    SELECT unit, year(period_end)::INT AS rate_year, max(value) FILTER (unit = 'USD') OVER (
        PARTITION BY cik, raw_tag, accession_number, period_start, period_end) / value AS quote
    FROM figures
),
rates AS (
    SELECT unit, rate_year, count(*) AS quotes, list(quote ORDER BY quote)[(count(*) + 1) // 2] AS rate
    FROM quoted WHERE unit != 'USD' AND quote IS NOT NULL GROUP BY unit, rate_year
)
SELECT cik, fiscal_year, fiscal_period, standard_concept, f.unit, value, rate_year, quotes,
    if(f.unit = 'USD', 1, rate) AS usd_rate, value * usd_rate AS usd_value
FROM {fct_financials} AS f LEFT JOIN rates ON rates.unit = f.unit AND rate_year <= year(period_end)
QUALIFY row_number() OVER (PARTITION BY financial_key ORDER BY rate_year DESC) = 1
