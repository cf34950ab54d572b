-- The profile table that ingesting the accepted issuers into an empty warehouse gives.
WITH submissions AS (SELECT * FROM {fetched_profiles})
SELECT * EXCLUDE (place) REPLACE (printf('%010d', cik) AS cik)
FROM {ranked_profiles}
WHERE place = 1 AND cik IN (SELECT cik FROM {seed_universe} WHERE accepted)
