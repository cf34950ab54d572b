-- The rows of `fetched` (payload_id, shape, body) whose body has the named shape at every depth.
-- A rule's key is a fixed key, '*' for the values of a map or '[]' for the elements of a list.
WITH RECURSIVE rules(shape, key, child, required) AS (VALUES
    ('fact', 'val', 'number', true),
    ('fact', 'accn', 'text', true),
    ('fact', 'start', 'day', false),
    ('fact', 'end', 'day', false),
    ('fact', 'fy', 'int', false),
    ('fact', 'fp', 'text', false),
    ('fact', 'form', 'text', false),
    ('fact', 'filed', 'day', false),
    ('fact', 'frame', 'text', false),
    ('fact_list', '[]', 'fact', true),
    ('units', '*', 'fact_list', true),
    ('tag', 'label', 'text', false),
    ('tag', 'description', 'text', false),
    ('tag', 'units', 'units', true),
    ('tags', '*', 'tag', true),
    ('taxonomies', '*', 'tags', true),
    ('facts_document', 'cik', 'long', true),
    ('facts_document', 'entityName', 'text', true),
    ('facts_document', 'facts', 'taxonomies', true),
    ('text_list', '[]', 'text', true),
    ('day_list', '[]', 'day', true),
    ('recent', 'accessionNumber', 'text_list', false),
    ('recent', 'form', 'text_list', false),
    ('recent', 'filingDate', 'day_list', false),
    ('recent', 'primaryDocument', 'text_list', false),
    ('recent', 'primaryDocDescription', 'text_list', false),
    ('filings', 'recent', 'recent', false),
    ('profile_document', 'cik', 'text', true),
    ('profile_document', 'name', 'text', true),
    ('profile_document', 'tickers', 'text_list', false),
    ('profile_document', 'exchanges', 'text_list', false),
    ('profile_document', 'sic', 'text', false),
    ('profile_document', 'sicDescription', 'text', false),
    ('profile_document', 'stateOfIncorporation', 'text', false),
    ('profile_document', 'fiscalYearEnd', 'text', false),
    ('profile_document', 'filings', 'filings', false),
    ('entry', 'cik_str', 'long', true),
    ('entry', 'ticker', 'text', true),
    ('entry', 'title', 'text', true),
    ('directory_document', '*', 'entry', true),
    ('concept_document', 'cik', 'long', true),
    ('concept_document', 'taxonomy', 'text', true),
    ('concept_document', 'tag', 'text', true),
    ('concept_document', 'entityName', 'text', true),
    ('concept_document', 'units', 'units', true),
    ('point', 'accn', 'text', true),
    ('point', 'cik', 'long', true),
    ('point', 'entityName', 'text', true),
    ('point', 'start', 'day', false),
    ('point', 'end', 'day', false),
    ('point', 'val', 'number', true),
    ('point_list', '[]', 'point', true),
    ('frame_document', 'taxonomy', 'text', true),
    ('frame_document', 'tag', 'text', true),
    ('frame_document', 'ccp', 'text', true),
    ('frame_document', 'uom', 'text', true),
    ('frame_document', 'label', 'text', false),
    ('frame_document', 'pts', 'int', false),
    ('frame_document', 'data', 'point_list', true)
),
nodes(payload_id, shape, required, value) AS (
    SELECT payload_id, shape, true, TRY_CAST(body AS JSON) FROM fetched
    UNION ALL
    SELECT payload_id, child, rules.required, unnest(CASE key
        WHEN '*' THEN json_extract(value, '$.*')
        WHEN '[]' THEN json_extract(value, '$[*]')
        ELSE [json_extract(value, '$.' || key)] END)
    FROM nodes JOIN rules USING (shape)
    WHERE json_type(value) = if(key = '[]', 'ARRAY', 'OBJECT')
),
judged AS (
    SELECT payload_id, json_type(value) AS kind, value ->> '$' AS text, CASE
        WHEN value IS NULL THEN NOT required
        WHEN kind = 'NULL' THEN NOT required AND shape IN ('text', 'day', 'int')
        WHEN shape = 'text' THEN kind = 'VARCHAR'
        WHEN shape = 'day' THEN
            text SIMILAR TO '\d{4}-\d\d-\d\d' AND TRY_CAST(text AS DATE) >= DATE '0001-01-01'
        WHEN shape = 'int'
            THEN text SIMILAR TO '[+-]?\d+(\.0+)?' AND TRY_CAST(text AS INT) IS NOT NULL
        WHEN shape = 'long'
            THEN text SIMILAR TO '[+-]?\d+(\.0+)?' AND TRY_CAST(text AS BIGINT) IS NOT NULL
        WHEN shape = 'number' THEN
            text SIMILAR TO '[-+.\deE]+' AND isfinite(TRY_CAST(text AS DOUBLE))
        WHEN shape LIKE '%list' THEN kind = 'ARRAY'
        WHEN shape = 'directory_document' THEN kind = 'OBJECT'
            AND [k FOR k IN json_keys(value) IF k NOT SIMILAR TO '\d{1,18}'] = []
        ELSE kind = 'OBJECT' END AS fits
    FROM nodes
)
SELECT * REPLACE (TRY_CAST(body AS JSON) AS body)
FROM fetched
WHERE payload_id NOT IN (SELECT payload_id FROM judged WHERE fits IS NOT TRUE)
