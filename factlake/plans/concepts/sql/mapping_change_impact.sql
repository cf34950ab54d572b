-- The authoritative values that differ between the governed and the drafted map.
WITH governed AS (SELECT * FROM {ranked_facts} WHERE place = 1),
drafted AS (
    WITH concept_map AS (SELECT * FROM {load_concept_map} WHERE verdict = 'ok')
    SELECT * FROM {ranked_facts} WHERE place = 1
)
SELECT cik, fiscal_year, fiscal_period, standard_concept,
    CASE WHEN o.place IS NULL THEN 'added' WHEN n.place IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    o.raw_tag AS old_tag, n.raw_tag AS new_tag, o.unit AS old_unit, n.unit AS new_unit,
    o.value AS old_value, n.value AS new_value
FROM governed AS o FULL JOIN drafted AS n USING (cik, fiscal_year, fiscal_period, standard_concept)
WHERE o.unit IS DISTINCT FROM n.unit OR o.value IS DISTINCT FROM n.value
