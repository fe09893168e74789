SELECT row_number() OVER (ORDER BY row_count DESC, platform)::INT AS position, *
FROM (SELECT $trim(platform) AS platform, count(*) AS row_count FROM critic_reviews GROUP BY 1)
QUALIFY position <= 10
