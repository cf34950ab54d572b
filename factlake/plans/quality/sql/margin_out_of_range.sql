-- Company-years with a net margin below -10 or above 10.
SELECT cik, fiscal_year, ticker, name, revenue, net_income, net_margin,
    if(net_margin > 10, 'high', 'low') AS side
FROM {mart_fundamentals_annual}
WHERE net_margin NOT BETWEEN -10 AND 10
