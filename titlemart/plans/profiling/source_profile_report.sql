WITH text_columns AS (
    SELECT table_name AS source_name, column_name,
        row_number() OVER (PARTITION BY table_name ORDER BY ordinal_position)::INT AS position
    FROM information_schema.columns
    WHERE table_name IN ('catalogue', 'monthly_stats', 'monthly_totals', 'critic_reviews')
        AND column_name NOT IN ('line_no', 'received_at')
),
records AS (
    SELECT 'catalogue' AS source_name, line_no, to_json(catalogue) AS record FROM catalogue
    UNION ALL SELECT 'monthly_stats', line_no, to_json(monthly_stats) FROM monthly_stats
    UNION ALL SELECT 'monthly_totals', line_no, to_json(monthly_totals) FROM monthly_totals
    UNION ALL SELECT 'critic_reviews', line_no, to_json(critic_reviews) FROM critic_reviews
),
profiles AS (
    SELECT source_name, position, column_name, count(line_no) AS row_count,
        count(line_no) - count(cell) AS null_count,
        CASE count(cell) WHEN 0 THEN 'empty'
            WHEN count($integer(cell)) THEN 'integer'
            WHEN count(*) FILTER ($is_number(cell)) THEN 'number'
            WHEN count(*) FILTER (lower($trim(cell)) IN ('true', 'false')) THEN 'boolean'
            ELSE 'text' END AS value_type,
        coalesce(first(cell ORDER BY line_no) FILTER (cell IS NOT NULL), '') AS earliest
    FROM (
        SELECT *, nullif(record ->> column_name, '') AS cell
        FROM text_columns LEFT JOIN records USING (source_name)
    )
    GROUP BY source_name, position, column_name
)
SELECT * EXCLUDE (earliest),
    replace(replace(if(length(earliest) > 60, earliest[:57] || '...', earliest), '|', '\|'), chr(10), ' ')
        AS example
FROM profiles
