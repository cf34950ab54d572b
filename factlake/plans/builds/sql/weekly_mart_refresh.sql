-- The publication checks as of 2026, and the sizes of the mart and its inputs.
WITH mart AS {mart_fundamentals_annual},
checks(check_name, severity, observed, passed) AS (
    SELECT 'mart_grain_is_unique', 'error', count(*), count(*) = 0
    FROM (SELECT 1 FROM mart GROUP BY cik, fiscal_year HAVING count(*) > 1)
    UNION ALL SELECT 'fact_referential_integrity', 'error', count(*), count(*) = 0
    FROM {orphan_facts}
    UNION ALL SELECT 'net_margin_within_bounds', 'warn', count(*), count(*) = 0
    FROM mart WHERE net_margin NOT BETWEEN -10 AND 10
    UNION ALL SELECT 'fundamentals_are_fresh', 'warn', coalesce(max(fiscal_year), 0) AS latest,
        latest >= 2026 - 2
    FROM mart
    UNION ALL SELECT 'mart_rows', 'info', count(*), true FROM mart
    UNION ALL SELECT 'bronze_company_facts', 'info', count(*), true FROM company_facts
    UNION ALL SELECT 'bronze_submissions', 'info', count(*), true FROM submissions
    UNION ALL SELECT 'bronze_ticker_map', 'info', count(*), true FROM ticker_map
)
SELECT * FROM checks
