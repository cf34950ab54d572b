-- The latest fetched version of each fact, with no cursor.
WITH company_facts AS (SELECT * FROM {fetched_facts})
SELECT * FROM {upsert_facts}
