-- A dated version of each company for every change of its attributes.
WITH days AS (
    SELECT cik, loaded_at::DATE AS day, struct_pack(
        ticker := nullif(split_part(tickers, ',', 1), ''), name, sic, industry := sic_description,
        fiscal_year_end, state := state_of_incorporation) AS attributes
    FROM {ranked_profiles}
    QUALIFY place = min(place) OVER (PARTITION BY cik, loaded_at::DATE)
),
starts AS (
    SELECT cik, attributes, if(row_number() OVER by_day = 1, DATE '1900-01-01', day) AS valid_from
    FROM days
    WINDOW by_day AS (PARTITION BY cik ORDER BY day)
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER by_day
)
SELECT md5(cik || '-' || valid_from) AS company_key, cik, attributes.*, valid_from,
    lead(valid_from) OVER (PARTITION BY cik ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
