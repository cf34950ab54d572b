-- The latest profile of each issuer, with its primary ticker and exchange.
SELECT cik, name AS company_name, nullif(split_part(tickers, ',', 1), '') AS primary_ticker,
    nullif(split_part(exchanges, ',', 1), '') AS primary_exchange,
    * EXCLUDE (cik, name, loaded_at, place)
FROM {ranked_profiles}
WHERE place = 1
