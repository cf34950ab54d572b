-- What a warehouse filled from all fetched documents holds on each issuer.
WITH facts AS (
    SELECT cik, count(*) AS fact_rows, count(DISTINCT accn) AS filings, max(filed) AS latest_filed
    FROM {latest_fetched_facts}
    GROUP BY cik
),
profiles AS (
    WITH submissions AS (SELECT * FROM {fetched_profiles})
    SELECT cik, name FROM {ranked_profiles} WHERE place = 1
),
directory AS (SELECT cik, count(*) AS directory_rows FROM {ingest_ticker_map} GROUP BY cik)
SELECT cik, name, coalesce(fact_rows, 0) AS fact_rows, coalesce(filings, 0) AS filings,
    latest_filed, coalesce(directory_rows, 0) AS directory_rows
FROM facts FULL JOIN profiles USING (cik) FULL JOIN directory USING (cik)
