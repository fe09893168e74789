WITH $entities
SELECT year, month,
    row_number() OVER (PARTITION BY year, month ORDER BY hours_watched DESC, title_key)::INT AS position,
    title_key, hours_watched, versions
FROM (
    SELECT year, month, title_key, count(DISTINCT line_no) AS versions,
        first(hours_watched ORDER BY received_at DESC, line_no DESC) AS hours_watched
    FROM chart_figures
    GROUP BY year, month, title_key
)
QUALIFY position <= 10
