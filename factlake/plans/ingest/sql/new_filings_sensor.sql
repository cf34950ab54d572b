-- The polls one after another, each handing its cursor to the next.
WITH RECURSIVE loads AS (
    SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS n,
        max(max(filed)) OVER (ORDER BY loaded_at) AS latest_filed
    FROM company_facts
    GROUP BY loaded_at
),
cursors(n, cursor_before) AS (
    SELECT 1, NULL::DATE
    UNION ALL
    SELECT n + 1, coalesce(latest_filed, cursor_before) FROM cursors JOIN loads USING (n)
)
SELECT loaded_at, latest_filed, cursor_before,
    CASE WHEN latest_filed IS NULL THEN 'nothing_landed'
         WHEN latest_filed = cursor_before THEN 'unchanged'
         ELSE 'run' END AS decision,
    if(decision = 'run', year(loaded_at), NULL)::INT AS run_fiscal_year
FROM loads JOIN cursors USING (n)
