WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents
    )
), windows AS (
    SELECT is_item, id, n_words, place,
           [word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text, lead(word, 4) OVER text] AS five
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY is_item, id ORDER BY place)
), shingles AS (
    SELECT DISTINCT is_item, id, five[1:width] AS shingle
    FROM windows, (SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item AND len(words) >= 3)
    WHERE place + width - 1 <= n_words AND (NOT is_item OR width = least(n_words, 5))
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
