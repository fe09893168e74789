WITH $entities,
keyed AS (
    SELECT 'catalogue' AS source_name, id::VARCHAR AS key_text, line_no,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (line_no)))) AS content
    FROM catalogue_rows
    UNION ALL
    SELECT 'monthly_stats', nullif(title_key, '') || '|' || strftime(period, '%Y-%m'), line_no,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (line_no, received_at))))
    FROM chart_rows
    UNION ALL
    SELECT 'monthly_totals', strftime(period, '%Y-%m'), line_no,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (line_no))))
    FROM totals_rows
    UNION ALL
    SELECT 'critic_reviews', nullif(title_key, '') || '|' || platform_key, line_no,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (line_no))))
    FROM review_rows
)
SELECT source_name, key_text, count(*) AS row_count, count(DISTINCT content) AS versions,
    min(line_no) AS first_line_no
FROM keyed
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
