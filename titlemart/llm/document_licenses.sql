-- The columns that the exact licence names decide; labels and score also depend on the notices.
WITH phrases(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'),
        ('mit license', 'mit')
),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
places AS (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
runs AS (
    SELECT row_no, place, concat_ws(
        ' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead, lead(word, 3) OVER ahead, ''
    ) AS run
    FROM places
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place)
),
findings AS (
    SELECT row_no, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM runs JOIN phrases ON starts_with(run, phrase || ' ')
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM texts LEFT JOIN findings USING (row_no)
