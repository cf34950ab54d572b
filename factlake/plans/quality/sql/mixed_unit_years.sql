-- Company-years with several units, or whose revenue is in another unit than the year before.
WITH years AS (
    SELECT cik, fiscal_year, string_agg(DISTINCT unit, ',' ORDER BY unit) AS units,
        count(DISTINCT unit) > 1 AS mixed_within,
        any_value(unit) FILTER (standard_concept = 'revenue') AS revenue_unit
    FROM {ranked_facts}
    WHERE place = 1 AND fiscal_period = 'FY'
    GROUP BY ALL
)
SELECT cik, fiscal_year, units, mixed_within,
    (revenue_unit != lag(revenue_unit) OVER (PARTITION BY cik ORDER BY fiscal_year)) IS TRUE
        AS growth_mixed
FROM years
QUALIFY mixed_within OR growth_mixed
