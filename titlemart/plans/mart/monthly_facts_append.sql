WITH $entities,
winners AS (
    SELECT *, if(received_at < TIMESTAMP '2024-01-01', 'stored', 'added') AS origin
    FROM chart_figures
    QUALIFY row_number() OVER (PARTITION BY title_key, period ORDER BY origin DESC, line_no) = 1
)
SELECT app_id, winners.* EXCLUDE (title_key, period, line_no, received_at)
FROM winners JOIN games USING (title_key) SEMI JOIN totals USING (period)
