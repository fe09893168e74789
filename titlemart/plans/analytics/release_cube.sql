WITH $entities,
labelled AS (
    SELECT app_id, coalesce(year(released)::VARCHAR, 'NONE') AS release_year,
        coalesce(genre, 'NONE') AS genre, coalesce(system, 'NONE') AS platform_name
    FROM games
    LEFT JOIN (SELECT app_id, unnest($keys(genres)) AS genre FROM games) USING (app_id)
    LEFT JOIN (SELECT app_id, unnest(systems) AS system FROM games) USING (app_id)
),
cells AS (SELECT * FROM labelled GROUP BY app_id, CUBE (release_year, genre, platform_name))
SELECT coalesce(release_year, 'ALL') AS release_year, coalesce(genre, 'ALL') AS genre,
    coalesce(platform_name, 'ALL') AS platform_name, count(*) AS games,
    count(*) FILTER (price_usd = 0) AS free_games, avg(price_usd) AS mean_price,
    sum(ups)::BIGINT AS positive_reviews
FROM cells JOIN games USING (app_id)
GROUP BY 1, 2, 3
