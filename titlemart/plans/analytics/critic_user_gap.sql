WITH $entities
SELECT platform_key AS platform, year(review_release_date)::INT AS release_year, count(*) AS entries,
    avg(meta_score) AS mean_critic, avg(user_review * 10) AS mean_player,
    avg(abs(meta_score - user_review * 10)) AS mean_gap,
    count(*) FILTER (meta_score > user_review * 10) AS critics_higher,
    count(*) FILTER (meta_score < user_review * 10) AS players_higher
FROM review_entries
WHERE meta_score IS NOT NULL AND user_review IS NOT NULL AND review_release_date IS NOT NULL
GROUP BY 1, 2
