WITH $entities
SELECT app_id, coalesce(name, '') AS name, title_key AS name_normalized, released AS release_date,
    $count0(required_age) AS required_age, price_usd, $count0(discount)::INT AS discount_pct,
    $count0(dlc_count) AS dlc_count, nullif(about_the_game, '') AS about,
    nullif(header_image, '') AS header_image_url, owners_min, owners_max, $count0(peak_ccu) AS peak_ccu,
    if($count(critic_score) BETWEEN 1 AND 100, $count(critic_score), NULL)::INT AS store_meta_score,
    if($count(user_score) BETWEEN 1 AND 100, $count(user_score), NULL)::INT AS store_user_score,
    ups AS store_positive_reviews, downs AS store_negative_reviews,
    $count0(achievements) AS achievements, $count0(recommendations) AS recommendations,
    $count0(avg_playtime_forever) AS avg_playtime_forever_min,
    $count0(median_playtime_forever) AS median_playtime_forever_min
FROM games
