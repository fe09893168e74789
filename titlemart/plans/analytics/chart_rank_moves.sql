WITH $entities,
ranked AS (
    SELECT *, rank() OVER (PARTITION BY period ORDER BY hours_watched DESC) AS hours_rank,
        period = min(period) OVER (PARTITION BY title_key) AS is_first
    FROM chart_entries
)
SELECT e.title_key, e.year, e.month, e.hours_watched, e.rank_in_month AS reported_rank, e.hours_rank,
    CASE WHEN e.is_first THEN 'new' WHEN earlier.period IS NULL THEN 'returned' ELSE 'stayed' END AS movement,
    earlier.hours_rank - e.hours_rank AS places_gained
FROM ranked AS e
LEFT JOIN ranked AS earlier
    ON earlier.title_key = e.title_key AND earlier.period = e.period - INTERVAL 1 MONTH
