-- One row per place in the parallel filing lists of a valid profile.
WITH lists AS (
    SELECT payload_id, fetched_at, body ->> 'cik' AS cik,
        body ->> '$.filings.recent.accessionNumber[*]' AS accessions,
        body ->> '$.filings.recent.form[*]' AS forms,
        body ->> '$.filings.recent.filingDate[*]' AS dates,
        body ->> '$.filings.recent.primaryDocument[*]' AS files,
        body ->> '$.filings.recent.primaryDocDescription[*]' AS descriptions
    FROM {profile_documents}
),
places AS (
    SELECT *, unnest(generate_series(
        1, greatest(len(accessions), len(forms), len(dates), len(files), len(descriptions)))) AS n
    FROM lists
)
SELECT payload_id, (n - 1)::INT AS position, fetched_at,
    if(cik SIMILAR TO '\d{1,18}', cik::BIGINT, NULL) AS cik, accessions[n] AS accession_number,
    forms[n] AS form, dates[n]::DATE AS filing_date, files[n] AS primary_document,
    descriptions[n] AS primary_doc_description
FROM places
