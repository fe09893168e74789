WITH $entities
SELECT genre, year,
    row_number() OVER (PARTITION BY genre, year ORDER BY hours_watched DESC, app_id)::INT AS position,
    app_id, name, hours_watched, months
FROM (SELECT app_id, year, sum(hours_watched)::BIGINT AS hours_watched, count(*) AS months FROM facts GROUP BY ALL)
JOIN (SELECT app_id, name, unnest($keys(genres)) AS genre FROM games) USING (app_id)
QUALIFY position <= 10
