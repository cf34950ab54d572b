-- The fact table that ingesting the accepted issuers into an empty warehouse gives.
WITH kept AS (
    SELECT * FROM facts_payloads
    WHERE TRY_CAST(TRY_CAST(body AS JSON) ->> 'cik' AS BIGINT)
        IN (SELECT cik FROM {seed_universe} WHERE accepted)
),
nothing_stored AS (SELECT * FROM company_facts LIMIT 0)
SELECT * FROM (
    WITH facts_payloads AS (SELECT * FROM kept), company_facts AS (SELECT * FROM nothing_stored)
    SELECT * FROM {ingest_company_facts}
)
