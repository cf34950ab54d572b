-- The years of the fact table after 2022 to 2024 were reloaded from the documents.
WITH reloaded AS (SELECT * FROM {latest_fetched_facts} WHERE fy BETWEEN 2022 AND 2024),
afterwards AS (
    SELECT *, true AS is_reloaded FROM reloaded
    UNION ALL
    SELECT *, false FROM {upsert_facts} WHERE fact_id NOT IN (SELECT fact_id FROM reloaded)
)
SELECT fy, count(*) AS row_count, count(DISTINCT cik) AS issuers,
    count(*) FILTER (is_reloaded) AS reloaded, max(filed) AS latest_filed
FROM afterwards
GROUP BY fy
