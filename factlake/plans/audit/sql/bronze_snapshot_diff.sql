-- The facts added or corrected since the start of 2021.
WITH early AS (SELECT * FROM company_facts WHERE loaded_at < TIMESTAMP '2021-01-01'),
earlier AS (WITH company_facts AS (SELECT * FROM early) SELECT * FROM {upsert_facts})
SELECT fact_id, if(o.fact_id IS NULL, 'added', 'changed') AS change, n.cik, n.raw_tag, n.accn,
    o.value AS old_value, n.value AS new_value, o.fy AS old_fy, n.fy AS new_fy
FROM {upsert_facts} AS n LEFT JOIN earlier AS o USING (fact_id)
WHERE (n.value, n.fy, n.form, n.filed) IS DISTINCT FROM (o.value, o.fy, o.form, o.filed)
