-- The share of each year's annual filers that have a value for each concept.
WITH filers AS (
    SELECT DISTINCT cik, fy AS fiscal_year, industry
    FROM {upsert_facts} AS facts LEFT JOIN {dim_company} AS companies USING (cik)
    WHERE fy IS NOT NULL AND fp = 'FY'
),
scoped AS (
    SELECT *, 'industry' AS scope FROM filers WHERE industry IS NOT NULL
    UNION ALL SELECT cik, fiscal_year, NULL, 'all' FROM filers
),
wanted AS (
    SELECT *, unnest((SELECT list(DISTINCT standard_concept) FROM concept_map)) AS standard_concept
    FROM scoped
)
SELECT fiscal_year, scope, industry, standard_concept, count(*) AS filers, count(value) AS covered,
    count(value) / count(*) AS coverage
FROM wanted
LEFT JOIN (SELECT * FROM {ranked_facts} WHERE place = 1 AND fiscal_period = 'FY')
    USING (cik, fiscal_year, standard_concept)
GROUP BY ALL
