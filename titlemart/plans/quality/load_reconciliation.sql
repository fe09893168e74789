WITH $delivery,
files AS (
    SELECT source_name, file_name,
        count(*) FILTER (status = 'ok') AS ok_lines, count(*) FILTER (status = 'short') AS short_lines,
        count(*) FILTER (status = 'long') AS long_lines,
        count(*) FILTER (status = 'broken') AS broken_lines, count(*) FILTER (status <> 'broken') AS loaded,
        first(announced_rows ORDER BY line_id) FILTER (line_pos = 1) AS announced_rows
    FROM source_lines LEFT JOIN data_lines USING (line_id, source_name, file_name)
    GROUP BY ALL
)
SELECT *, CASE WHEN announced_rows IS NULL THEN 'unknown'
    WHEN abs(loaded::HUGEINT - announced_rows) * 20 <= announced_rows THEN 'match'
    ELSE 'mismatch' END AS verdict
FROM files
