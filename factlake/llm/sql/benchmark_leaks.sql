-- Per document, the benchmark items of whose distinct five-word shingles it has 80 % or more.
-- An item of fewer words is one shingle, and is compared with the shingles of its own width.
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id, unnest([
        concat_ws(' ', words[i], if(width > 1, words[i + 1], NULL), if(width > 2, words[i + 2], NULL),
            if(width > 3, words[i + 3], NULL), if(width > 4, words[i + 4], NULL))
        FOR i IN generate_series(1, len(words) - width + 1)
    ]) AS shingle
    FROM worded, widths WHERE NOT is_item OR width = least(len(words), 5)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
    coalesce(string_agg(item_id::VARCHAR, ',' ORDER BY item_id), '') AS item_ids
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
