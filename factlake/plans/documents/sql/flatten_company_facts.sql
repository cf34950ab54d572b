-- One row per value that a valid fact document reports.
WITH tagged AS (SELECT * EXCLUDE (tag), tag -> 'units' AS units FROM {document_tags})
SELECT * FROM {facts_by_unit}
