-- Pairs of issuers whose names share at least 70% of their trigrams.
WITH names AS (
    SELECT cik, regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g') AS bare FROM {dim_company}
),
grams AS (
    SELECT cik, unnest(runs) AS gram, len(runs) AS size
    FROM (
        SELECT cik, list_distinct([substr(bare, i, 3) FOR i IN range(1, length(bare) - 1)]) AS runs
        FROM names
    )
)
SELECT a.cik AS cik_a, b.cik AS cik_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams AS a JOIN grams AS b ON a.gram = b.gram AND a.cik < b.cik
GROUP BY a.cik, b.cik, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
