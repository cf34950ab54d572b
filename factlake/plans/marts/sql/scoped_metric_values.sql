-- Each non-null metric value, once among all companies and once within its industry.
WITH known AS (SELECT * FROM {metric_values} WHERE value IS NOT NULL)
SELECT *, 'industry' AS scope FROM known WHERE industry IS NOT NULL
UNION ALL
SELECT * REPLACE (NULL AS industry), 'all' FROM known
