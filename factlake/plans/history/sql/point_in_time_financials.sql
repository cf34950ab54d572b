-- The winner among the facts filed up to each filing day, wherever it changes.
WITH facts AS (
    SELECT *, struct_pack(cik, fiscal_year, fiscal_period, standard_concept) AS grain
    FROM {ranked_facts}
    WHERE filed_date IS NOT NULL
),
days AS (
    SELECT DISTINCT grain, filed_date AS known_from,
        min(place) OVER (PARTITION BY grain ORDER BY filed_date) AS place
    FROM facts
),
changes AS (
    SELECT *
    FROM days JOIN facts USING (grain, place)
    WINDOW by_day AS (PARTITION BY grain ORDER BY known_from)
    QUALIFY unit IS DISTINCT FROM lag(unit) OVER by_day OR value != lag(value) OVER by_day
)
SELECT cik, fiscal_year, fiscal_period, standard_concept, known_from,
    lead(known_from) OVER (PARTITION BY grain ORDER BY known_from) AS known_to, unit, value,
    accession_number
FROM changes
