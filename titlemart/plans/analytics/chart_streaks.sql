WITH $entities
SELECT title_key, min(period) AS first_month, max(period) AS last_month, count(*)::INT AS months,
    sum(hours_watched)::BIGINT AS hours_watched, first(period ORDER BY hours_watched DESC, period) AS peak_month
FROM (
    SELECT *, year * 12 + month - row_number() OVER (PARTITION BY title_key ORDER BY period) AS streak
    FROM chart_entries
)
GROUP BY title_key, streak
