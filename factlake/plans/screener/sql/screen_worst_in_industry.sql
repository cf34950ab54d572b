-- The 25 lowest returns on equity among the pooled trusts of 2023.
SELECT row_number() OVER (ORDER BY roe, ticker, cik)::INT AS position,
    * EXCLUDE (company_key, total_assets, total_equity, total_liabilities, roa), roe AS rank_metric
FROM {mart_fundamentals_annual}
WHERE roe IS NOT NULL AND industry = 'Pooled Trusts' AND fiscal_year = 2023
QUALIFY position <= 25
