-- Landed rows per week of filing and form, and their delays.
SELECT date_trunc('week', filed)::DATE AS week_start, form, count(*) AS landed_rows,
    count(*) FILTER (loaded_at::DATE - filed > 45) AS late_rows,
    max(loaded_at::DATE - filed)::INT AS max_delay_days
FROM company_facts
GROUP BY ALL
