-- The failures of every declared data test.
WITH facts AS {stg_companyfacts},
profiles AS {stg_submissions},
directory AS {stg_ticker_map},
dim AS {dim_company},
fct AS {fct_financials},
mart AS {mart_fundamentals_annual},
null_counts AS (
    SELECT 'stg_companyfacts' AS model,
        count(*) - count(COLUMNS(['cik', 'raw_tag', 'value', 'taxonomy'])) AS '\0' FROM facts
    UNION ALL BY NAME SELECT 'stg_submissions' AS model,
        count(*) - count(COLUMNS(['cik', 'company_name'])) AS '\0' FROM profiles
    UNION ALL BY NAME SELECT 'stg_ticker_map' AS model,
        count(*) - count(COLUMNS(['cik', 'ticker'])) AS '\0' FROM directory
    UNION ALL BY NAME SELECT 'dim_company' AS model,
        count(*) - count(COLUMNS(['company_key', 'cik', 'is_current'])) AS '\0' FROM dim
    UNION ALL BY NAME SELECT 'fct_financials' AS model,
        count(*) - count(COLUMNS(['financial_key', 'cik', 'standard_concept', 'value'])) AS '\0'
        FROM fct
    UNION ALL BY NAME SELECT 'mart_fundamentals_annual' AS model,
        count(*) - count(COLUMNS(['cik', 'fiscal_year'])) AS '\0' FROM mart
),
counts(test, model, column_name, failures) AS (
    SELECT 'not_null', * FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (model)))
    UNION ALL SELECT 'unique', 'stg_submissions', 'cik', count(*)
    FROM (SELECT 1 FROM profiles GROUP BY cik HAVING count(cik) > 1)
    UNION ALL SELECT 'unique', 'stg_ticker_map', 'ticker', count(*)
    FROM (SELECT 1 FROM directory GROUP BY ticker HAVING count(ticker) > 1)
    UNION ALL SELECT 'unique', 'dim_company', 'company_key', count(*)
    FROM (SELECT 1 FROM dim GROUP BY company_key HAVING count(company_key) > 1)
    UNION ALL SELECT 'unique', 'fct_financials', 'financial_key', count(*)
    FROM (SELECT 1 FROM fct GROUP BY financial_key HAVING count(financial_key) > 1)
    UNION ALL SELECT 'unique', 'mart_fundamentals_annual', 'cik,fiscal_year', count(*)
    FROM (SELECT 1 FROM mart GROUP BY cik, fiscal_year HAVING count(*) > 1)
    UNION ALL SELECT 'accepted_values', 'dim_company', 'is_current', count(DISTINCT is_current)
    FROM dim WHERE is_current NOT IN (true, false)
    UNION ALL SELECT 'accepted_values', 'fct_financials', 'standard_concept',
        count(DISTINCT standard_concept)
    FROM fct WHERE standard_concept
        NOT IN ('revenue', 'net_income', 'total_assets', 'total_equity', 'total_liabilities')
    UNION ALL SELECT 'relationships', 'fct_financials', 'cik', count(*)
    FROM fct WHERE cik NOT IN (SELECT cik FROM dim)
    UNION ALL SELECT 'accepted_range', 'mart_fundamentals_annual', 'net_margin', count(*)
    FROM mart WHERE net_margin NOT BETWEEN -10 AND 10
    UNION ALL SELECT 'revenue_tags_mapped', 'stg_companyfacts', 'raw_tag', count(*)
    FROM {uncovered_revenue_tags}
)
SELECT test, model, column_name, if(test = 'revenue_tags_mapped', 'warn', 'error') AS severity,
    failures, failures = 0 AS passed
FROM counts
