-- All fetched facts in the columns of the bronze table.
WITH company_facts AS (SELECT *, fetched_at AS loaded_at FROM {flatten_company_facts})
SELECT * FROM {identified_facts}
