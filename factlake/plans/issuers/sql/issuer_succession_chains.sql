-- Each issuer's successor, and the end of its chain of successors.
WITH RECURSIVE listings AS (
    SELECT cik, upper(ticker) AS ticker, loaded_at,
        max(loaded_at) OVER (PARTITION BY cik) AS last_seen
    FROM ticker_map
),
issuers AS (
    SELECT own.cik, own.last_seen,
        first(heir.cik ORDER BY heir.loaded_at, heir.cik) AS successor_cik
    FROM listings AS own
    LEFT JOIN listings AS heir ON heir.ticker = own.ticker
        AND heir.loaded_at >= own.last_seen AND heir.last_seen > own.last_seen
    WHERE own.loaded_at = own.last_seen
    GROUP BY ALL
),
walks(cik, reached, hops) AS (
    SELECT cik, cik, 0 FROM issuers
    UNION ALL
    SELECT walks.cik, successor_cik, hops + 1
    FROM walks JOIN issuers ON issuers.cik = reached
    WHERE successor_cik IS NOT NULL
)
SELECT cik, last_seen, successor_cik, arg_max(reached, hops) AS final_cik, max(hops) AS hops
FROM issuers JOIN walks USING (cik)
GROUP BY ALL
