-- Each authoritative fact with its loads, and the best candidate that has another unit or value.
WITH ranked AS (
    SELECT *, count(*) OVER grain AS candidates, row_number() OVER (grain ORDER BY
        unit != 'USD', filed_date DESC, accession_number DESC, period_end DESC, period_start DESC,
        raw_tag, value DESC, form DESC, unit, fact_id) AS place
    FROM {facts_normalized}
    WHERE fiscal_year IS NOT NULL AND fiscal_period IS NOT NULL
    WINDOW grain AS (PARTITION BY cik, fiscal_year, fiscal_period, standard_concept)
),
loads AS (
    SELECT fact_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM {identified_facts} GROUP BY fact_id
)
SELECT w.cik, w.fiscal_year, w.fiscal_period, w.standard_concept, w.fact_id, w.raw_tag,
    w.accession_number, w.unit, w.value, first_loaded_at, last_loaded_at, w.candidates,
    r.fact_id AS rival_fact_id, r.unit AS rival_unit, r.value AS rival_value,
    CASE WHEN r.fact_id IS NULL THEN NULL
        WHEN (w.unit = 'USD') != (r.unit = 'USD') THEN 'usd'
        WHEN w.filed_date IS DISTINCT FROM r.filed_date THEN 'filed_date'
        WHEN w.accession_number != r.accession_number THEN 'accession_number'
        WHEN w.period_end IS DISTINCT FROM r.period_end THEN 'period_end'
        WHEN w.period_start IS DISTINCT FROM r.period_start THEN 'period_start'
        WHEN w.raw_tag != r.raw_tag THEN 'raw_tag'
        WHEN w.value != r.value THEN 'value'
        WHEN w.form IS DISTINCT FROM r.form THEN 'form'
        ELSE 'unit' END AS decided_by
FROM ranked AS w JOIN loads ON loads.fact_id = w.fact_id
LEFT JOIN ranked AS r ON r.cik = w.cik AND r.fiscal_year = w.fiscal_year
    AND r.fiscal_period = w.fiscal_period AND r.standard_concept = w.standard_concept
    AND (r.unit, r.value) != (w.unit, w.value)
WHERE w.place = 1
QUALIFY row_number() OVER (PARTITION BY w.fact_id ORDER BY r.place) = 1
