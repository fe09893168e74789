WITH $entities
SELECT title_key, games, first_app_id, last_app_id, coalesce(months, 0) AS chart_entries,
    coalesce(platforms, 0) AS review_entries, (coalesce(hours, 0) * (games - 1))::BIGINT AS extra_hours
FROM (
    SELECT title_key, count(*) AS games, min(app_id) AS first_app_id, max(app_id) AS last_app_id
    FROM games GROUP BY ALL
)
LEFT JOIN (
    SELECT title_key, count(*) AS months, sum(hours_watched) AS hours FROM chart_entries GROUP BY ALL
) USING (title_key)
LEFT JOIN (SELECT title_key, count(*) AS platforms FROM review_entries GROUP BY ALL) USING (title_key)
WHERE title_key <> '' AND games > 1
