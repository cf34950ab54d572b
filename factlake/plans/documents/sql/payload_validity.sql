-- Whether each fetched document is valid.
WITH fetched_anywhere AS (
    SELECT 'facts_payloads' AS source_table, payload_id FROM facts_payloads
    UNION ALL SELECT 'submission_payloads', payload_id FROM submission_payloads
    UNION ALL SELECT 'ticker_payloads', payload_id FROM ticker_payloads
    UNION ALL SELECT 'lookup_payloads', payload_id FROM lookup_payloads
),
good AS (
    SELECT 'facts_payloads' AS source_table, payload_id FROM {facts_documents}
    UNION ALL SELECT 'submission_payloads', payload_id FROM {profile_documents}
    UNION ALL SELECT 'ticker_payloads', payload_id FROM {directory_documents}
    UNION ALL SELECT 'lookup_payloads', payload_id FROM {lookup_documents}
)
SELECT source_table, payload_id, good.payload_id IS NOT NULL AS valid
FROM fetched_anywhere LEFT JOIN good USING (source_table, payload_id)
