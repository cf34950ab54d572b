-- The normalized facts of each period and concept, numbered from the most authoritative.
SELECT *, row_number() OVER (PARTITION BY cik, fiscal_year, fiscal_period, standard_concept ORDER BY
    unit != 'USD', filed_date DESC, accession_number DESC, period_end DESC, period_start DESC,
    raw_tag, value DESC, form DESC, unit) AS place
FROM {facts_normalized}
WHERE fiscal_year IS NOT NULL AND fiscal_period IS NOT NULL
