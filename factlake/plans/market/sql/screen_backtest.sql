-- Next month's mean return for each fifth of a month's net margin ranking.
WITH month_ends AS (
    SELECT *, date_trunc('month', price_date)::DATE AS month
    FROM {prices_with_known_earnings}
    QUALIFY price_date = max(price_date) OVER (PARTITION BY cik, date_trunc('month', price_date))
),
members AS (
    SELECT cik, month, close_price,
        1 + 5 * (row_number() OVER (PARTITION BY month ORDER BY net_margin DESC, cik) - 1)
            // count(*) OVER (PARTITION BY month) AS quintile
    FROM month_ends
    WHERE net_margin IS NOT NULL AND fiscal_year >= year(month) - 2
)
SELECT m.month, quintile::INT AS quintile, count(*) AS issuers, count(n.close_price) AS priced,
    avg(n.close_price / m.close_price - 1) AS mean_return
FROM members AS m
LEFT JOIN month_ends AS n ON n.cik = m.cik AND n.month = m.month + INTERVAL 1 MONTH
GROUP BY ALL
