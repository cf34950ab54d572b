-- Annual values 100 times above or below both of their neighbours.
WITH placed AS (
    SELECT cik, standard_concept, fiscal_year, unit, value,
        lag(value) OVER series AS previous_value, lead(value) OVER series AS next_value
    FROM {ranked_facts}
    WHERE place = 1 AND fiscal_period = 'FY' AND value != 0
    WINDOW series AS (PARTITION BY cik, standard_concept, unit ORDER BY fiscal_year)
)
SELECT *, CASE
    WHEN abs(value) >= 100 * greatest(abs(previous_value), abs(next_value)) THEN 'high'
    WHEN least(abs(previous_value), abs(next_value)) >= 100 * abs(value) THEN 'low' END AS direction
FROM placed
WHERE previous_value IS NOT NULL AND next_value IS NOT NULL AND direction IS NOT NULL
