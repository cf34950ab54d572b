-- Each distinct frame entry against the landed facts of the same filing, tag, unit and period.
SELECT e.taxonomy, e.raw_tag, e.unit, e.frame, e.cik, e.accn, e.start_date, e.end_date,
    e.value AS frame_value,
    if(bool_or(f.value = e.value), any_value(e.value), max(f.value)) AS landed_value,
    CASE WHEN count(f.value) = 0 THEN 'missing'
         WHEN bool_or(f.value = e.value) THEN 'equal'
         ELSE 'different' END AS status
FROM {flatten_frames} AS e
LEFT JOIN {upsert_facts} AS f
    ON f.cik = e.cik AND f.taxonomy = e.taxonomy AND f.raw_tag = e.raw_tag AND f.unit = e.unit
    AND f.accn = e.accn AND f.start_date IS NOT DISTINCT FROM e.start_date
    AND f.end_date IS NOT DISTINCT FROM e.end_date
GROUP BY ALL
