-- The size of each model.
SELECT 'stg_companyfacts' AS model, 'view' AS kind, count(*) AS row_count,
    count(DISTINCT cik) AS issuers, coalesce(max(fiscal_year), 0) AS latest_fiscal_year
FROM {stg_companyfacts}
UNION ALL
SELECT 'stg_submissions', 'view', count(*), count(DISTINCT cik), NULL FROM {stg_submissions}
UNION ALL SELECT 'stg_ticker_map', 'view', count(*), count(DISTINCT cik), NULL FROM {stg_ticker_map}
UNION ALL SELECT 'concept_map', 'table', count(*), NULL, NULL FROM concept_map
UNION ALL SELECT 'dim_company', 'table', count(*), count(DISTINCT cik), NULL FROM {dim_company}
UNION ALL
SELECT 'fct_financials', 'table', count(*), count(DISTINCT cik), coalesce(max(fiscal_year), 0)
FROM {fct_financials}
UNION ALL
SELECT 'mart_fundamentals_annual', 'table', count(*), count(DISTINCT cik),
    coalesce(max(fiscal_year), 0)
FROM {mart_fundamentals_annual}
