WITH $listings
SELECT dump_id, app_id, fetched_at, name, title_key AS name_normalized, $number(price) AS price,
    $integer(discount) AS discount, tags
FROM listings
