-- The profile rows with a readable cik, numbered from each issuer's latest.
WITH readable AS (
    SELECT * REPLACE (cik::BIGINT AS cik) FROM submissions WHERE cik SIMILAR TO '\d{1,18}'
)
SELECT *, row_number() OVER (PARTITION BY cik ORDER BY
    loaded_at DESC, name DESC, tickers DESC, exchanges DESC, sic DESC, sic_description DESC,
    state_of_incorporation DESC, fiscal_year_end DESC) AS place
FROM readable
