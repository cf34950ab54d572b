-- Periods of a filing with several tags of one concept and more than one value.
SELECT cik, accession_number, standard_concept, unit, period_start, period_end,
    string_agg(DISTINCT raw_tag, ',' ORDER BY raw_tag) AS tags, min(value) AS min_value,
    max(value) AS max_value
FROM {facts_normalized}
GROUP BY ALL
HAVING count(DISTINCT raw_tag) >= 2 AND min_value != max_value
