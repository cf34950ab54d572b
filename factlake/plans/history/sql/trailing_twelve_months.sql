-- Sums over each quarter and the three before it, where all four are known.
WITH quarters AS (SELECT *, fiscal_year * 4 + quarter AS n FROM {quarterly_fundamentals})
SELECT q.cik, q.fiscal_year, q.quarter,
    if(count(s.revenue) = 4, sum(s.revenue ORDER BY s.n), NULL) AS ttm_revenue,
    if(count(s.net_income) = 4, sum(s.net_income ORDER BY s.n), NULL) AS ttm_net_income,
    ttm_net_income / nullif(ttm_revenue, 0) AS ttm_net_margin,
    ttm_net_income / nullif(q.total_equity, 0) AS ttm_roe
FROM quarters AS q JOIN quarters AS s ON s.cik = q.cik AND s.n BETWEEN q.n - 3 AND q.n
GROUP BY q.cik, q.fiscal_year, q.quarter, q.total_equity
