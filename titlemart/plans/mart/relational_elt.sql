WITH $delivery,
catalogue AS (FROM delivered_catalogue WHERE status <> 'broken'),
monthly_stats AS (SELECT *, NULL::TIMESTAMP AS received_at FROM delivered_stats),
monthly_totals AS (FROM delivered_totals),
critic_reviews AS (FROM delivered_reviews)
SELECT table_name, row_count FROM ($model_counts)
UNION ALL SELECT 'stg_catalogue', count(*) FROM catalogue
UNION ALL SELECT 'stg_monthly_stats', count(*) FROM monthly_stats
UNION ALL SELECT 'stg_monthly_totals', count(*) FROM monthly_totals
UNION ALL SELECT 'stg_critic_reviews', count(*) FROM critic_reviews
