WITH $entities,
rated AS (
    SELECT unnest($keys(genres)) AS genre, hours, score, owners_min::HUGEINT + owners_max AS owners
    FROM games
    JOIN (SELECT title_key, sum(hours_watched) AS hours FROM chart_entries GROUP BY ALL) USING (title_key)
    JOIN (SELECT title_key, max(meta_score) AS score FROM review_entries GROUP BY ALL) USING (title_key)
    WHERE score IS NOT NULL AND owners_min IS NOT NULL
),
ranked AS (
    SELECT genre,
        (rank() OVER by_hours + count(*) OVER by_hours) / 2 AS hours,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS score,
        (rank() OVER by_owners + count(*) OVER by_owners) / 2 AS owners
    FROM rated
    WINDOW by_hours AS (PARTITION BY genre ORDER BY rated.hours),
        by_score AS (PARTITION BY genre ORDER BY rated.score),
        by_owners AS (PARTITION BY genre ORDER BY rated.owners)
)
SELECT genre, count(*) AS games,
    if(count(*) >= 3 AND min(hours) < max(hours) AND min(score) < max(score),
        round(corr(hours, score), 9), NULL) AS score_rho,
    if(count(*) >= 3 AND min(hours) < max(hours) AND min(owners) < max(owners),
        round(corr(hours, owners), 9), NULL) AS owners_rho
FROM ranked
GROUP BY genre
