-- Each fetched tag with its issuers, its most given label and description, and its units.
WITH tags AS (
    SELECT taxonomy, raw_tag, cik, tag ->> 'label' AS label, tag ->> 'description' AS description,
        json_keys(tag -> 'units') AS units
    FROM {document_tags}
),
voted AS (
    SELECT *,
        count(DISTINCT cik) OVER (PARTITION BY taxonomy, raw_tag, label) AS label_votes,
        count(DISTINCT cik) OVER (PARTITION BY taxonomy, raw_tag, description) AS description_votes
    FROM tags
)
SELECT taxonomy, raw_tag, count(DISTINCT cik) AS issuers,
    first(label ORDER BY label IS NULL, label_votes DESC, label) AS label,
    first(description ORDER BY description IS NULL, description_votes DESC, description)
        AS description,
    list_aggregate(list_sort(list_distinct(flatten(list(units)))), 'string_agg', ',') AS units
FROM voted
GROUP BY taxonomy, raw_tag
