-- The rows of company_facts with their ids.
SELECT sha1(concat(nullif(cik, 0), '|', taxonomy, '|', raw_tag, '|', unit, '|', accn, '|',
        start_date, '|', end_date, '|', fp, '|', frame)) AS fact_id,
    cik, taxonomy, raw_tag, unit, value, fy, fp, form, frame, accn, start_date, end_date, filed,
    loaded_at
FROM company_facts
