-- Each line of the draft with its fields and its verdict.
WITH split AS (
    SELECT line_no,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written,
        len(written) = 5 AND array_to_string(written, ',') = line_text AS well_formed
    FROM concept_map_draft
    WHERE line_text NOT IN ('', 'raw_tag,taxonomy,standard_concept,sign,notes')
),
parsed AS (
    SELECT line_no, if(well_formed, [
        nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '') FOR f IN written
    ], NULL) AS fields
    FROM split
)
SELECT line_no, fields[1] AS raw_tag, fields[2] AS taxonomy, fields[3] AS standard_concept,
    CASE fields[4] WHEN '1' THEN 1 WHEN '+1' THEN 1 WHEN '-1' THEN -1 END AS sign,
    fields[5] AS notes,
    CASE WHEN fields IS NULL THEN 'malformed'
         WHEN list_count(fields[1:4]) < 4 THEN 'missing_field'
         WHEN sign IS NULL THEN 'bad_sign'
         WHEN standard_concept
             NOT IN ('revenue', 'net_income', 'total_assets', 'total_equity', 'total_liabilities')
             THEN 'unknown_concept'
         WHEN count(*) OVER (PARTITION BY fields[1]) > 1 THEN 'duplicate_tag'
         ELSE 'ok' END AS verdict
FROM parsed
