-- Authoritative facts of issuers that the dimension lacks.
SELECT financial_key, cik, fiscal_year, fiscal_period, standard_concept, value, filed_date
FROM {fct_financials}
WHERE company_key IS NULL
