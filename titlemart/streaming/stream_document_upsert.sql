WITH $listings
SELECT app_id, dump_id, fetched_at, name, coalesce($number(price), 0) AS price_usd,
    coalesce($integer(discount), 0) AS discount_pct, listings, first_seen
FROM current_listings
JOIN (SELECT app_id, count(*) AS listings, min(fetched_at) AS first_seen FROM raw_listings GROUP BY ALL)
    USING (app_id)
