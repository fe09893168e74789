WITH $entities,
spans AS (
    SELECT 'monthly_stats' AS source_name, min(period) AS earliest, max(period) AS latest,
        count(DISTINCT period) AS periods, list(DISTINCT period) AS covered,
        count(DISTINCT nullif(game, '')) AS titles
    FROM chart_rows
    UNION ALL
    SELECT 'monthly_totals', min(period), max(period), count(DISTINCT period), list(DISTINCT period), NULL
    FROM totals_rows
)
SELECT source_name, strftime(earliest, '%Y-%m') AS first_period, strftime(latest, '%Y-%m') AS last_period,
    periods,
    coalesce([strftime(start, '%Y-%m') FOR start IN generate_series(earliest, latest, INTERVAL 1 MONTH)
        IF NOT list_contains(covered, start::DATE)], []) AS gaps,
    titles
FROM spans
