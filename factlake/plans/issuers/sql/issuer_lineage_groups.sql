-- Each issuer with the least issuer that shared tickers connect it to.
WITH RECURSIVE holdings AS (SELECT DISTINCT cik, upper(ticker) AS ticker FROM ticker_map),
connected(cik, other) AS (
    SELECT cik, cik FROM holdings
    UNION
    SELECT connected.cik, theirs.cik
    FROM connected
    JOIN holdings AS ours ON ours.cik = other
    JOIN holdings AS theirs USING (ticker)
)
SELECT connected.cik, min(other) AS lineage_id, count(DISTINCT other) AS issuers,
    count(DISTINCT ticker) AS tickers
FROM connected JOIN holdings ON holdings.cik = other
GROUP BY ALL
