-- The latest version of each fact.
SELECT * FROM {identified_facts}
QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY
    loaded_at DESC, filed DESC, value DESC, fy DESC, form DESC, fp DESC, frame DESC,
    taxonomy DESC, raw_tag DESC, unit DESC) = 1
