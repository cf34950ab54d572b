-- All fetched facts with the cursor of their run, and whether it admits them.
WITH incoming AS (SELECT * FROM {fetched_facts}),
cursors AS (
    SELECT loaded_at, greatest(
        (SELECT max(filed) FROM company_facts),
        (SELECT max(filed) FROM incoming WHERE incoming.loaded_at < runs.loaded_at)) AS cursor
    FROM (SELECT DISTINCT loaded_at FROM incoming) AS runs
)
SELECT *, filed IS NULL OR cursor IS NULL OR filed >= cursor AS admitted
FROM incoming JOIN cursors USING (loaded_at)
