-- All landed directory rows, followed by all fetched entries with their later keys.
SELECT *, NULL::VARCHAR AS exchange, NULL::BIGINT AS lot_size FROM ticker_map
UNION ALL
SELECT cik, ticker, title, loaded_at, exchange, lot_size FROM {directory_entries}
