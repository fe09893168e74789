WITH $entities,
checked AS (
    SELECT 'catalogue' AS source_name, line_no, unnest([
        if(id IS NULL, 'bad_id', NULL),
        if(name IS NULL, 'name_null', NULL),
        if(length(name) > 500, 'name_length', NULL),
        if($count(discount) > 100, 'discount_range', NULL),
        if(owners_min > owners_max, 'owners_order', NULL),
        if($count(required_age) > 255 OR $count(dlc_count) > 65535 OR $count(achievements) > 65535,
            'type_range', NULL),
        if(list_has_all(['', 'true', 'false'], [lower($trim(flag)) FOR flag IN [windows, mac, linux]]),
            NULL, 'flag_value')
    ]) AS rule
    FROM catalogue_rows
    UNION ALL
    SELECT 'critic_reviews', line_no, unnest([
        if(platform IS NULL, 'platform_null', NULL),
        if($count(meta_score) > 100, 'meta_score_range', NULL),
        if($number(user_review) NOT BETWEEN 0 AND 10, 'user_review_range', NULL)
    ])
    FROM critic_reviews
    UNION ALL SELECT 'monthly_stats', line_no, 'bad_period' FROM chart_rows WHERE period IS NULL
    UNION ALL SELECT 'monthly_totals', line_no, 'bad_period' FROM totals_rows WHERE period IS NULL
)
SELECT DISTINCT * FROM checked WHERE rule IS NOT NULL
