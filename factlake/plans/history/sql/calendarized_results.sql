-- Annual flows spread over their days, the later fiscal year taking a day, summed by calendar year.
WITH days AS (
    SELECT cik, standard_concept, unit, fiscal_year, value / (period_end - period_start + 1) AS share,
        period_start + unnest(range(period_end - period_start + 1))::INT AS day
    FROM {fct_financials}
    WHERE fiscal_period = 'FY' AND standard_concept IN ('revenue', 'net_income')
        AND period_start <= period_end
),
taken AS (
    SELECT cik, standard_concept, unit, day, arg_max(share, fiscal_year) AS share FROM days GROUP BY ALL
)
SELECT cik, standard_concept, unit, year(day)::INT AS calendar_year, fsum(share) AS value,
    count(*)::INT AS covered_days, count(*) = dayofyear(make_date(year(min(day)), 12, 31)) AS complete
FROM taken
GROUP BY cik, standard_concept, unit, calendar_year
