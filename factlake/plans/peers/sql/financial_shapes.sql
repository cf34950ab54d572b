-- The point of each company-year that has all four axes.
SELECT cik, fiscal_year, [
    log10(total_assets),
    log10(revenue / total_assets),
    5 * greatest(-1, least(1, net_margin)),
    5 * greatest(-1, least(1, total_equity / total_assets))
] AS point
FROM {mart_fundamentals_annual}
WHERE revenue > 0 AND total_assets > 0 AND net_income IS NOT NULL AND total_equity IS NOT NULL
