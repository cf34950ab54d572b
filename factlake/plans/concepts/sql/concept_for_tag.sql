-- Each tag in use with its concept and its weight.
SELECT f.taxonomy, raw_tag, standard_concept, (f.taxonomy = m.taxonomy) IS TRUE AS mapped,
    count(*) AS facts, count(DISTINCT cik) AS issuers, min(filed) AS first_filed,
    max(filed) AS last_filed
FROM {upsert_facts} AS f LEFT JOIN concept_map AS m USING (raw_tag)
GROUP BY ALL
