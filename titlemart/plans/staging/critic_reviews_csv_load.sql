WITH $delivery
SELECT line_no AS line_id, $trim(name) AS name, $title_key(name) AS name_normalized,
    $trim(platform) AS platform, $date(release_date) AS release_date,
    nullif($trim(summary), '') AS summary, $integer(meta_score) AS meta_score,
    $number(user_review) AS user_review
FROM delivered_reviews
WHERE $trim(name) <> ''
