-- Filings with fetched facts that are absent from the table after the ingest.
SELECT cik, accn, count(DISTINCT fact_id) AS missed_facts, max(filed) AS filed,
    min(loaded_at) AS first_fetched_at, cik NOT IN (SELECT cik FROM company_facts) AS new_issuer
FROM {fetched_facts}
WHERE fact_id NOT IN (SELECT fact_id FROM {ingest_company_facts})
GROUP BY cik, accn
