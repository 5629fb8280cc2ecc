-- The words of each document that lie in a window of a benchmark item, by joining every window of every length.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, item_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
        UNION ALL BY NAME
        SELECT false AS is_item, doc_id, text FROM documents
    )
), passages AS MATERIALIZED (
    SELECT row_no, is_item, item_id, size, start,
        list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM (
        SELECT row_no, is_item, item_id, least(len(words), 13) AS size, unnest(words) AS word,
            unnest(range(len(words))) AS start
        FROM texts
    )
), windows AS (
    SELECT item_id, size, passage FROM passages WHERE is_item AND len(passage) = size
), openings AS (
    SELECT row_no, start, passage[:sizes.size] AS passage
    FROM passages JOIN (SELECT DISTINCT size FROM windows) sizes ON sizes.size <= len(passage)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT row_no, item_id, unnest(range(start, start + size)) AS word_no FROM openings JOIN windows USING (passage)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
