-- The valid profile documents in the columns of the submissions table.
SELECT body ->> 'cik' AS cik, body ->> 'name' AS name,
    list_aggregate(body ->> '$.tickers[*]', 'string_agg', ',') AS tickers,
    list_aggregate(body ->> '$.exchanges[*]', 'string_agg', ',') AS exchanges,
    body ->> 'sic' AS sic, body ->> 'sicDescription' AS sic_description,
    body ->> 'stateOfIncorporation' AS state_of_incorporation,
    body ->> 'fiscalYearEnd' AS fiscal_year_end, fetched_at AS loaded_at
FROM {profile_documents}
