-- Each authoritative fact with the company version that was current on its filing day.
SELECT f.cik, fiscal_year, fiscal_period, standard_concept, value, filed_date, company_key, ticker,
    name, industry, is_current
FROM (SELECT * FROM {ranked_facts} WHERE place = 1) AS f
ASOF LEFT JOIN {company_history} AS v
    ON v.cik = f.cik AND valid_from <= coalesce(filed_date, DATE '9999-12-31')
