-- The valid concept and frame documents.
WITH fetched AS (
    SELECT *, feed || '_document' AS shape FROM lookup_payloads WHERE feed IN ('concept', 'frame')
)
SELECT * FROM {valid_documents}
