-- When each filing was first listed, and when its facts first came.
WITH listed AS (
    SELECT cik, accession_number AS accn, min(fetched_at) AS listed_at
    FROM {recent_filings}
    WHERE cik IS NOT NULL AND accession_number IS NOT NULL
    GROUP BY ALL
),
delivered AS (
    SELECT cik, accn, min(fetched_at) AS facts_at FROM {flatten_company_facts} GROUP BY ALL
)
SELECT cik, accn, listed_at, facts_at,
    CASE WHEN facts_at IS NULL THEN 'listed_only'
         WHEN listed_at IS NULL THEN 'facts_only'
         ELSE 'matched' END AS status
FROM listed FULL JOIN delivered USING (cik, accn)
