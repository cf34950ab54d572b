-- Rows per bronze view and issuer after ingesting the accepted issuers.
SELECT view_name, cik, count(*) AS row_count, max(loaded_at) AS last_loaded_at
FROM (
    SELECT 'bronze_company_facts' AS view_name, cik, loaded_at FROM {universe_facts}
    UNION ALL SELECT 'bronze_submissions', cik::BIGINT, loaded_at FROM {universe_profiles}
    UNION ALL SELECT 'bronze_ticker_map', cik, loaded_at FROM {ingest_ticker_map}
)
GROUP BY ALL
