WITH numeric_columns AS (
    SELECT 'catalogue' AS source_name, unnest([
        'price', 'score_rank', 'peak_ccu', 'required_age', 'discount', 'dlc_count', 'critic_score',
        'user_score', 'positive', 'negative', 'achievements', 'recommendations', 'avg_playtime_forever',
        'avg_playtime_two_weeks', 'median_playtime_forever', 'median_playtime_two_weeks']) AS column_name
    UNION ALL SELECT 'monthly_stats', unnest([
        'rank_in_month', 'hours_watched', 'hours_streamed', 'peak_viewers', 'peak_channels', 'streamers',
        'avg_viewers', 'avg_channels', 'avg_viewer_ratio'])
    UNION ALL SELECT 'monthly_totals', unnest([
        'hours_watched', 'avg_viewers', 'peak_viewers', 'streams', 'avg_channels', 'games_streamed',
        'viewer_ratio'])
    UNION ALL SELECT 'critic_reviews', unnest(['meta_score', 'user_review'])
),
records AS (
    SELECT 'catalogue' AS source_name, to_json(catalogue) AS record FROM catalogue
    UNION ALL SELECT 'monthly_stats', to_json(monthly_stats) FROM monthly_stats
    UNION ALL SELECT 'monthly_totals', to_json(monthly_totals) FROM monthly_totals
    UNION ALL SELECT 'critic_reviews', to_json(critic_reviews) FROM critic_reviews
),
tallies AS (
    SELECT *,
        if(column_name IN ('price', 'score_rank', 'avg_viewer_ratio', 'viewer_ratio', 'user_review'),
            $number(cell), $integer(cell)) AS figure,
        $trim(cell) = '' AS is_blank
    FROM (
        SELECT source_name, column_name, record ->> column_name AS cell, count(record) AS cells
        FROM numeric_columns LEFT JOIN records USING (source_name)
        GROUP BY ALL
    )
)
SELECT source_name, column_name,
    sum(if(is_blank, cells, 0))::BIGINT AS blank_values,
    sum(if(figure < 0, cells, 0))::BIGINT AS negative_values,
    sum(if(figure >= 0, cells, 0))::BIGINT AS good_values,
    sum(if(figure IS NULL AND NOT is_blank, cells, 0))::BIGINT AS bad_values,
    first(cell ORDER BY cells DESC, cell) FILTER (figure IS NULL AND NOT is_blank) AS common_bad
FROM tallies
GROUP BY ALL
