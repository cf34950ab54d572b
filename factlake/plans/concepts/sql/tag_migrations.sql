-- Issuers whose winning annual tag differs from that of their year before.
WITH steps AS (
    SELECT cik, standard_concept, fiscal_year, raw_tag AS to_tag,
        lag(raw_tag) OVER (PARTITION BY cik, standard_concept ORDER BY fiscal_year) AS from_tag
    FROM {ranked_facts}
    WHERE place = 1 AND fiscal_period = 'FY'
)
SELECT standard_concept, fiscal_year, from_tag, to_tag, count(DISTINCT cik) AS issuers
FROM steps
WHERE from_tag != to_tag
GROUP BY ALL
