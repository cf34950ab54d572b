-- Company-years whose nearest earlier year is not the one just before.
SELECT cik, fiscal_year,
    lag(fiscal_year) OVER (PARTITION BY cik ORDER BY fiscal_year) AS previous_year,
    fiscal_year - previous_year - 1 AS missing_years, revenue_growth_yoy
FROM {mart_fundamentals_annual}
QUALIFY missing_years >= 1
