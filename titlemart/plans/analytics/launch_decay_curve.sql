WITH $entities,
observed AS (
    SELECT title_key, period AS launched, hours_watched AS launch_hours,
        unnest(generate_series(period, (SELECT max(period) FROM chart_entries), INTERVAL 1 MONTH))::DATE AS period
    FROM games JOIN chart_entries USING (title_key)
    WHERE period = date_trunc('month', released) AND hours_watched > 0
)
SELECT year(launched)::INT AS release_year, date_diff('month', launched, period)::INT AS age,
    count(*) AS games, count(line_no) AS still_charted,
    coalesce(sum(hours_watched), 0)::BIGINT AS hours_watched, sum(launch_hours)::BIGINT AS launch_hours,
    coalesce(sum(hours_watched), 0) / sum(launch_hours) AS retention
FROM observed LEFT JOIN chart_entries USING (title_key, period)
GROUP BY 1, 2
