-- One message per refused request with its unknown tickers, each once, in request order.
SELECT request_id, 'unknown tickers: ' || string_agg(ticker, ', ' ORDER BY position) AS message
FROM (
    SELECT request_id, ticker, min(position) AS position
    FROM {seed_universe}
    WHERE cik IS NULL
    GROUP BY ALL
)
GROUP BY request_id
