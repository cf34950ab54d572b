-- What the cursor makes of each run of fact documents.
SELECT loaded_at AS fetched_at, cursor, count(*) AS fetched_rows,
    count(*) FILTER (NOT admitted) AS skipped_rows,
    count(DISTINCT fact_id) FILTER (admitted) AS merged_rows
FROM {facts_under_cursor}
GROUP BY ALL
