-- Each tag of the governed or the drafted map, and what the draft does to it.
SELECT raw_tag,
    CASE WHEN o.raw_tag IS NULL THEN 'added'
         WHEN n.raw_tag IS NULL THEN 'removed'
         WHEN (o.taxonomy, o.standard_concept, o.sign) = (n.taxonomy, n.standard_concept, n.sign)
             THEN 'same'
         ELSE 'changed' END AS status,
    o.taxonomy AS old_taxonomy, n.taxonomy AS new_taxonomy, o.standard_concept AS old_concept,
    n.standard_concept AS new_concept, o.sign AS old_sign, n.sign AS new_sign
FROM concept_map AS o
FULL JOIN (SELECT * FROM {load_concept_map} WHERE verdict = 'ok') AS n USING (raw_tag)
