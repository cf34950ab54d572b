-- The last directory copy with upper-case tickers.
SELECT cik, upper(ticker) AS ticker, title AS company_title
FROM ticker_map
QUALIFY loaded_at = max(loaded_at) OVER ()
