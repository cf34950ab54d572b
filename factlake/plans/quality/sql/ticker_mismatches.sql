-- Companies whose ticker the current directory does not list under their cik.
SELECT c.cik, upper(c.ticker) AS ticker, name, min(d.cik) AS listed_cik
FROM {dim_company} AS c LEFT JOIN {stg_ticker_map} AS d ON d.ticker = upper(c.ticker)
WHERE c.ticker IS NOT NULL
GROUP BY c.cik, c.ticker, name
HAVING bool_or(d.cik = c.cik) IS NOT TRUE
