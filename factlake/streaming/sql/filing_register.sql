-- Each filing of each issuer, and when its rows landed.
SELECT cik, accn, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    count(*) AS landed_rows, max(filed) AS filed, max(form) AS form
FROM company_facts
GROUP BY ALL
