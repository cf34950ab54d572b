-- One row per issuer entry in a valid frame document.
WITH entries AS (
    SELECT payload_id, body ->> 'taxonomy' AS taxonomy, body ->> 'tag' AS raw_tag,
        body ->> 'ccp' AS frame, body ->> 'uom' AS unit, body ->> 'label' AS label,
        (body ->> 'pts')::INT AS pts, unnest(body -> '$.data[*]') AS entry,
        generate_subscripts(body -> '$.data[*]', 1) - 1 AS position
    FROM {lookup_documents}
    WHERE feed = 'frame'
)
SELECT payload_id, position::INT AS position, taxonomy, raw_tag, frame, unit, label, pts,
    (entry ->> 'cik')::BIGINT AS cik, entry ->> 'entityName' AS entity_name,
    entry ->> 'accn' AS accn, (entry ->> 'start')::DATE AS start_date,
    (entry ->> 'end')::DATE AS end_date, (entry ->> 'val')::DOUBLE AS value
FROM entries
