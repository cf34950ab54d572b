-- The current companies, numbered in ticker order.
SELECT row_number() OVER (ORDER BY ticker, cik) AS position, cik, ticker, name
FROM {dim_company}
WHERE is_current
