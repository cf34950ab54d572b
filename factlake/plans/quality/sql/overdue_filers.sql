-- Currently listed issuers without an annual filing in the 456 days before the directory's day.
SELECT listed.cik, listed.loaded_at::DATE AS listed_on, max(filed) AS last_annual_filed,
    (listed_on - last_annual_filed)::INT AS days_since
FROM ticker_map AS listed LEFT JOIN {upsert_facts} AS f ON f.cik = listed.cik AND fp = 'FY'
WHERE listed.loaded_at = (SELECT max(loaded_at) FROM ticker_map)
GROUP BY listed.cik, listed.loaded_at
HAVING days_since IS NULL OR days_since > 456
