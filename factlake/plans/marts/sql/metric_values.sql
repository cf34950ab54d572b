-- The annual mart in long form, nulls included.
SELECT * FROM {mart_fundamentals_annual}
UNPIVOT INCLUDE NULLS (value FOR metric IN (
    revenue, net_income, total_assets, total_equity, total_liabilities,
    net_margin, roa, roe, debt_to_equity, revenue_growth_yoy))
