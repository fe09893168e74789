WITH $listings
SELECT app_id,
    CASE WHEN fetched_at < TIMESTAMP '2025-02-01' THEN 'kept'
        WHEN app_id IN (SELECT app_id FROM listings WHERE fetched_at < TIMESTAMP '2025-02-01') THEN 'replaced'
        ELSE 'inserted' END AS action,
    dump_id, name, coalesce($number(price), 0) AS price_usd,
    coalesce($integer(discount), 0) AS discount_pct, coalesce($integer(positive), 0) AS positive_reviews,
    tags
FROM current_listings
