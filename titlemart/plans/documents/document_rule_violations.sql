WITH $entities, $listings,
timeline AS (FROM current_listings JOIN chart_rows USING (title_key) WHERE title_key <> ''),
breaches AS (
    SELECT app_id, 'name_required' AS rule FROM current_listings WHERE name IS NULL
    UNION ALL SELECT app_id, 'name_length' FROM current_listings WHERE length(name) > 500
    UNION ALL SELECT app_id, 'age_range' FROM current_listings
        WHERE $integer(required_age) NOT BETWEEN 0 AND 21
    UNION ALL SELECT app_id, 'discount_range' FROM current_listings
        WHERE $integer(discount) NOT BETWEEN 0 AND 100
    UNION ALL SELECT app_id, 'price_negative' FROM current_listings WHERE $number(price) < 0
    UNION ALL SELECT DISTINCT app_id, 'figure_negative' FROM current_fields
        WHERE $integer(text) < 0 AND field IN ('dlc_count', 'peak_ccu', 'positive', 'negative',
            'achievements', 'recommendations', 'average_playtime_forever', 'median_playtime_forever')
    UNION ALL SELECT app_id, 'timeline_period' FROM timeline WHERE period IS NULL
    UNION ALL SELECT app_id, 'timeline_negative' FROM timeline
        WHERE $number(avg_viewer_ratio) < 0 OR list_min([$integer(figure) FOR figure IN [
            rank_in_month, hours_watched, hours_streamed, peak_viewers, peak_channels, streamers,
            avg_viewers, avg_channels]]) < 0
    UNION ALL SELECT app_id, 'review_score' FROM current_listings JOIN review_rows USING (title_key)
        WHERE title_key <> ''
            AND ($integer(meta_score) NOT BETWEEN 0 AND 100 OR $number(user_review) NOT BETWEEN 0 AND 10)
)
SELECT app_id, rule, count(*) AS breaches FROM breaches GROUP BY ALL
