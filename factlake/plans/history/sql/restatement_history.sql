-- Reports of an item whose value differs from the report before.
WITH reports AS (
    SELECT cik, raw_tag, unit, period_start, period_end, accession_number, standard_concept,
        filed_date, value
    FROM {facts_normalized}
    WHERE period_end IS NOT NULL AND filed_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cik, raw_tag, unit, period_start, period_end, accession_number
        ORDER BY filed_date DESC, value DESC) = 1
)
SELECT *, lag(accession_number) OVER item AS previous_accession,
    lag(value) OVER item AS previous_value, value - previous_value AS difference
FROM reports
WINDOW item AS (
    PARTITION BY cik, raw_tag, unit, period_start, period_end ORDER BY filed_date, accession_number)
QUALIFY value != previous_value
