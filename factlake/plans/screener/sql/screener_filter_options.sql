-- The mart's industries, ascending, and its years, descending.
WITH mart AS {mart_fundamentals_annual}
SELECT 'industry' AS filter_name, industry AS choice,
    row_number() OVER (ORDER BY industry)::INT AS position
FROM mart WHERE industry IS NOT NULL GROUP BY industry
UNION ALL
SELECT 'fiscal_year', fiscal_year::VARCHAR, row_number() OVER (ORDER BY fiscal_year DESC)::INT
FROM mart GROUP BY fiscal_year
