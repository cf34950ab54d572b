-- The valid pages of the ticker directory.
WITH fetched AS (SELECT *, 'directory_document' AS shape FROM ticker_payloads)
SELECT * FROM {valid_documents}
