-- One row per value in a valid document with one tag of one issuer.
WITH tagged AS (
    SELECT payload_id, body ->> 'entityName' AS entity_name, (body ->> 'cik')::BIGINT AS cik,
        body ->> 'taxonomy' AS taxonomy, body ->> 'tag' AS raw_tag, body -> 'units' AS units
    FROM {lookup_documents}
    WHERE feed = 'concept'
)
SELECT * FROM {facts_by_unit}
