-- The company dimension over the landed and the fetched profiles.
WITH merged AS {ingest_submissions}
SELECT * FROM (WITH submissions AS (SELECT * FROM merged) SELECT * FROM {dim_company})
