-- Each requested ticker with its issuer, and whether all tickers of its request were found.
WITH lists AS (
    SELECT request_id, [item FOR item IN [
        regexp_replace(typed, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')
        FOR typed IN string_split(tickers, ',')] IF item != ''] AS items
    FROM universe_requests
),
requested AS (
    SELECT request_id, (generate_subscripts(items, 1) - 1)::INT AS position,
        upper(unnest(items)) AS ticker
    FROM lists
),
listed AS (
    SELECT upper(d.ticker) AS ticker, cik, title
    FROM {ingest_ticker_map} AS d
    QUALIFY row_number() OVER (
        PARTITION BY upper(d.ticker) ORDER BY entry_no DESC, cik DESC, title DESC) = 1
)
SELECT request_id, position, ticker, cik, printf('%010d', cik) AS cik_padded, title,
    bool_and(cik IS NOT NULL) OVER (PARTITION BY request_id) AS accepted
FROM requested LEFT JOIN listed USING (ticker)
