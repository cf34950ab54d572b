-- Each tag that links lead to from a mapped tag, with the nearest such tag.
WITH RECURSIVE facts AS (SELECT *, [taxonomy, raw_tag] AS tag FROM {upsert_facts}),
reach AS (SELECT tag, count(DISTINCT cik) AS issuers FROM facts GROUP BY tag),
agreements AS (
    SELECT a.tag, b.tag AS other, count(DISTINCT cik) AS agreeing
    FROM facts AS a JOIN facts AS b USING (cik, unit, end_date, value)
    WHERE a.start_date IS NOT DISTINCT FROM b.start_date AND value != 0 AND a.tag != b.tag
    GROUP BY ALL
),
links AS (
    SELECT agreements.tag, other
    FROM agreements
    JOIN reach AS one ON one.tag = agreements.tag
    JOIN reach AS two ON two.tag = other
    WHERE agreeing >= 2 AND agreeing * 20 >= least(one.issuers, two.issuers)
),
walks(tag, standard_concept, source_tag, hops) AS (
    SELECT tag, standard_concept, raw_tag, 0
    FROM reach JOIN concept_map ON tag = [taxonomy, raw_tag]
    UNION
    SELECT other, standard_concept, source_tag, hops + 1
    FROM walks JOIN links USING (tag)
    WHERE hops < (SELECT count(DISTINCT tag) FROM links)
)
SELECT tag[1] AS taxonomy, tag[2] AS raw_tag, standard_concept, source_tag, hops
FROM walks
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY hops, source_tag) = 1
