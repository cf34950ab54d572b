-- Every entry of every valid directory page, and whether its run is the newest valid one.
WITH pages AS (
    SELECT *, fetched_at = max(fetched_at) OVER () AS is_newest FROM {directory_documents}
),
entries AS (
    SELECT fetched_at, is_newest, unnest(json_keys(body)) AS ordinal, unnest(body -> '$.*') AS entry
    FROM pages
)
SELECT ordinal::BIGINT AS entry_no, (entry ->> 'cik_str')::BIGINT AS cik,
    entry ->> 'ticker' AS ticker, entry ->> 'title' AS title, fetched_at AS loaded_at, is_newest,
    if(json_type(entry, 'exchange') = 'VARCHAR', entry ->> 'exchange', NULL) AS exchange,
    TRY_CAST(regexp_extract(entry ->> 'lot_size', '^[+-]?\d+(\.0+)?$') AS BIGINT) AS lot_size
FROM entries
