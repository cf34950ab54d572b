-- Requested issuers with invalid documents after their last valid one.
WITH fetches AS (
    SELECT 'facts_payloads' AS source_table, request_cik, fetched_at,
        payload_id IN (SELECT payload_id FROM {facts_documents}) AS valid
    FROM facts_payloads
    UNION ALL
    SELECT 'submission_payloads', request_cik, fetched_at,
        payload_id IN (SELECT payload_id FROM {profile_documents})
    FROM submission_payloads
),
dated AS (
    SELECT *, max(fetched_at) FILTER (valid) OVER (PARTITION BY source_table, request_cik)
        AS last_valid_at
    FROM fetches
)
SELECT source_table, request_cik, last_valid_at, count(*) AS failed_fetches,
    max(fetched_at) AS last_failed_at
FROM dated
WHERE last_valid_at IS NULL OR fetched_at > last_valid_at
GROUP BY ALL
