WITH $entities
SELECT genre, e.year, e.month, count(*) AS titles, sum(e.hours_watched)::BIGINT AS hours_watched,
    sum(hours_streamed)::BIGINT AS hours_streamed, sum(e.hours_watched) / nullif(max(site_hours), 0) AS share
FROM chart_entries AS e
JOIN (SELECT DISTINCT title_key, name_key AS genre FROM game_names WHERE kind = 'genre') USING (title_key)
LEFT JOIN totals USING (period)
GROUP BY ALL
