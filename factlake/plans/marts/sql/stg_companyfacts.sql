-- The latest version of each fact under the staged column names.
SELECT fact_id, cik, taxonomy, raw_tag, unit, value, fy AS fiscal_year, fp AS fiscal_period, form,
    frame, accn AS accession_number, start_date AS period_start, end_date AS period_end,
    filed AS filed_date, loaded_at
FROM {upsert_facts}
