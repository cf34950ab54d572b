-- The greatest positive close per upper-cased ticker and day.
SELECT upper(ticker) AS ticker, price_date, max(close_price) AS close_price
FROM closing_prices
WHERE close_price > 0
GROUP BY ALL
