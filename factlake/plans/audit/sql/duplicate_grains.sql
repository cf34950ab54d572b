-- Keys on several rows of a landed table, with their number of distinct contents.
SELECT * FROM (
    SELECT 'company_facts' AS table_name, fact_id AS grain, count(*) AS row_count,
        count(DISTINCT (value, fy, form, filed)) AS versions
    FROM {identified_facts}
    GROUP BY fact_id
    UNION ALL
    SELECT 'submissions', cik::VARCHAR, count(*), count(DISTINCT (
        name, tickers, exchanges, sic, sic_description, state_of_incorporation, fiscal_year_end))
    FROM {ranked_profiles}
    GROUP BY cik
    UNION ALL
    SELECT 'ticker_map', ticker, count(*), count(DISTINCT (cik, company_title))
    FROM {stg_ticker_map}
    GROUP BY ticker
)
WHERE row_count >= 2
