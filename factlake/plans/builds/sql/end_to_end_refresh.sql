-- The annual mart over the tables that ingesting the accepted issuers gives.
WITH ingested_facts AS {universe_facts}, ingested_profiles AS {universe_profiles}
SELECT * FROM (
    WITH company_facts AS (SELECT * FROM ingested_facts),
    submissions AS (SELECT * FROM ingested_profiles)
    SELECT * FROM {mart_fundamentals_annual}
)
