-- The mapped facts under their concepts, with signs aligned.
SELECT fact_id, cik, fiscal_year, fiscal_period, form, unit, accession_number, filed_date,
    period_start, period_end, raw_tag, standard_concept, value * sign AS value
FROM {stg_companyfacts} JOIN concept_map USING (taxonomy, raw_tag)
