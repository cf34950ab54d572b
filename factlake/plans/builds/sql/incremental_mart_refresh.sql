-- The mart rows that differ between the loads before July 2024 and all loads.
WITH early_facts AS (SELECT * FROM company_facts WHERE loaded_at < TIMESTAMP '2024-07-01'),
early_profiles AS (SELECT * FROM submissions WHERE loaded_at < TIMESTAMP '2024-07-01'),
old_mart AS (
    WITH company_facts AS (SELECT * FROM early_facts), submissions AS (SELECT * FROM early_profiles)
    SELECT * FROM {mart_fundamentals_annual}
),
new_mart AS {mart_fundamentals_annual}
SELECT *, 'insert' AS change FROM new_mart ANTI JOIN old_mart USING (cik, fiscal_year)
UNION ALL
SELECT *, 'delete' FROM old_mart ANTI JOIN new_mart USING (cik, fiscal_year)
UNION ALL
SELECT *, 'update'
FROM (SELECT * FROM new_mart EXCEPT SELECT * FROM old_mart)
SEMI JOIN old_mart USING (cik, fiscal_year)
