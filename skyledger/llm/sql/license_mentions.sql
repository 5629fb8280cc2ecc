-- The places where each document names a family of licences.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), marked AS (
    SELECT row_no, place, CASE
        WHEN word IN ('mit', 'apache') AND second = 'license' THEN word
        WHEN word = 'general' AND second = 'public' AND third = 'license' THEN 'gpl'
    END AS label
    FROM (
        SELECT row_no, unnest(range(len(words))) AS place, unnest(words) AS word, unnest(words[2:]) AS second,
            unnest(words[3:]) AS third
        FROM docs
    )
), found AS (
    SELECT row_no, count(*) AS places, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM marked WHERE label IS NOT NULL GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
    coalesce(labels, '') AS base_labels
FROM docs LEFT JOIN found USING (row_no)
