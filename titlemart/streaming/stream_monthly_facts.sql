WITH $entities,
winners AS (
    FROM chart_figures
    QUALIFY row_number() OVER (PARTITION BY title_key, period ORDER BY received_at DESC, line_no DESC) = 1
)
SELECT app_id, winners.* EXCLUDE (title_key, period, line_no, received_at)
FROM winners JOIN games USING (title_key) SEMI JOIN totals USING (period)
