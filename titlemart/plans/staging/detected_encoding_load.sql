WITH $delivery,
encoded AS (
    SELECT *,
        CASE WHEN bool_and(utf8 IS NOT NULL) OVER file THEN 'utf-8'
            WHEN bool_or(list_has_any(codes, [129, 141, 143, 144, 157])) OVER file THEN 'latin-1'
            ELSE 'cp1252' END AS encoding,
        CASE source_name WHEN 'catalogue' THEN 40 WHEN 'monthly_stats' THEN 12
            WHEN 'monthly_totals' THEN 9 WHEN 'critic_reviews' THEN 6 END AS width
    FROM decoded_lines
    WINDOW file AS (PARTITION BY source_name, file_name)
),
texts AS (
    SELECT *, ',' || regexp_replace(
        CASE encoding WHEN 'utf-8' THEN utf8 WHEN 'cp1252' THEN cp1252 ELSE latin1 END, '\r\z', ''
    ) AS line
    FROM encoded WHERE line_pos > 1
),
split AS (
    SELECT *, if(
        width IS NOT NULL AND regexp_full_match(line, '(,("([^"]|"")*"|[^",]*))+'),
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line, ',("(?:[^"]|"")*"|[^",]*)', 1)],
        NULL) AS f
    FROM texts
)
SELECT line_id, source_name, encoding,
    CASE WHEN f IS NULL THEN 'broken' WHEN len(f) < width THEN 'short'
        WHEN len(f) > width THEN 'long' ELSE 'ok' END AS status,
    if(f IS NULL, NULL, list_resize(f, width)) AS fields
FROM split
