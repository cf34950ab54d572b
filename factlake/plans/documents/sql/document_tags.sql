-- One row per valid fact document, taxonomy and tag, with the tag's JSON.
WITH taxonomies AS (
    SELECT payload_id, fetched_at, (body ->> 'cik')::BIGINT AS cik,
        unnest(json_keys(body -> 'facts')) AS taxonomy, unnest(body -> '$.facts.*') AS tags
    FROM {facts_documents}
)
SELECT * EXCLUDE (tags), unnest(json_keys(tags)) AS raw_tag, unnest(tags -> '$.*') AS tag
FROM taxonomies
