WITH $entities,
filled AS (
    SELECT title_key, period, line_no IS NOT NULL AS charted, coalesce(hours_watched, 0) AS hours
    FROM (
        SELECT title_key, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
        FROM chart_entries GROUP BY title_key
    )
    LEFT JOIN chart_entries USING (title_key, period)
)
SELECT title_key, year(period)::INT AS year, month(period)::INT AS month, charted, hours AS hours_watched,
    hours - lag(hours) OVER timeline AS hours_change,
    (sum(hours) OVER (timeline ROWS 11 PRECEDING))::BIGINT AS hours_12m,
    hours / nullif(lag(hours, 12) OVER timeline, 0) AS year_ratio
FROM filled
WINDOW timeline AS (PARTITION BY title_key ORDER BY period)
