-- The landed facts after the admitted facts of all runs have replaced or joined them.
WITH taken AS (SELECT * FROM {facts_under_cursor} WHERE admitted),
merged AS (WITH company_facts AS (SELECT * FROM taken) SELECT * FROM {upsert_facts})
SELECT * FROM merged
UNION ALL
SELECT * FROM {upsert_facts} WHERE fact_id NOT IN (SELECT fact_id FROM merged)
