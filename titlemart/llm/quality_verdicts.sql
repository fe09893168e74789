-- The text signals and the base rule; the verdict also depends on the certified cutoffs.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
places AS (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
runs AS (
    SELECT row_no, place,
        word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead
            || ' ' || lead(word, 3) OVER ahead || ' ' || lead(word, 4) OVER ahead AS run
    FROM places
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (
    SELECT row_no, place FROM runs QUALIFY count(run) OVER (PARTITION BY row_no, run) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT place + step) AS repeats
    FROM repeated, range(5) AS steps(step)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
