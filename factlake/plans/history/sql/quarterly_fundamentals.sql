-- Dollar values per company and quarter; the fourth quarter's flows are what the others leave.
WITH periods AS (
    PIVOT (SELECT * FROM {ranked_facts} WHERE place = 1 AND unit = 'USD')
    ON standard_concept
    IN ('revenue', 'net_income', 'total_assets', 'total_equity', 'total_liabilities')
    USING any_value(value)
    GROUP BY cik, fiscal_year, fiscal_period
)
SELECT cik, fiscal_year, list_position(['Q1', 'Q2', 'Q3', 'FY'], p.fiscal_period) AS quarter,
    if(quarter = 4, p.revenue - q1.revenue - q2.revenue - q3.revenue, p.revenue) AS revenue,
    if(quarter = 4, p.net_income - q1.net_income - q2.net_income - q3.net_income, p.net_income)
        AS net_income,
    p.total_assets, p.total_equity, p.total_liabilities
FROM periods AS p
LEFT JOIN (SELECT * FROM periods WHERE fiscal_period = 'Q1') AS q1 USING (cik, fiscal_year)
LEFT JOIN (SELECT * FROM periods WHERE fiscal_period = 'Q2') AS q2 USING (cik, fiscal_year)
LEFT JOIN (SELECT * FROM periods WHERE fiscal_period = 'Q3') AS q3 USING (cik, fiscal_year)
WHERE p.fiscal_period IN ('Q1', 'Q2', 'Q3', 'FY')
