-- The latest profile of each issuer among the landed and the fetched ones.
WITH together AS (SELECT * FROM submissions UNION ALL SELECT * FROM {fetched_profiles})
SELECT * EXCLUDE (place) REPLACE (printf('%010d', cik) AS cik)
FROM (WITH submissions AS (SELECT * FROM together) SELECT * FROM {ranked_profiles})
WHERE place = 1
