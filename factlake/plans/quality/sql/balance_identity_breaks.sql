-- Periods whose assets are more than 1% away from liabilities plus equity.
WITH chosen AS (SELECT * FROM {ranked_facts} WHERE place = 1)
SELECT cik, fiscal_year, fiscal_period, unit, a.value AS total_assets,
    l.value AS total_liabilities, e.value AS total_equity, a.value - l.value - e.value AS gap
FROM chosen AS a
JOIN chosen AS l USING (cik, fiscal_year, fiscal_period, unit)
JOIN chosen AS e USING (cik, fiscal_year, fiscal_period, unit)
WHERE a.standard_concept = 'total_assets' AND l.standard_concept = 'total_liabilities'
    AND e.standard_concept = 'total_equity' AND 100 * abs(gap) > abs(a.value)
