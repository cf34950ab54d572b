-- The first listing of each filing that never landed.
SELECT accession_number, cik, form, filing_date, fetched_at AS first_seen_at
FROM {recent_filings}
WHERE accession_number IS NOT NULL AND accession_number NOT IN (SELECT accn FROM company_facts)
QUALIFY row_number() OVER (
    PARTITION BY accession_number ORDER BY fetched_at, payload_id, position) = 1
