-- The valid profile documents.
WITH fetched AS (SELECT *, 'profile_document' AS shape FROM submission_payloads)
SELECT * FROM {valid_documents}
