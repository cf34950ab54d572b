-- The valid fact documents.
WITH fetched AS (SELECT *, 'facts_document' AS shape FROM facts_payloads)
SELECT * FROM {valid_documents}
