WITH $listings
SELECT field,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS listings, count(*) / (SELECT count(*) FROM raw_listings) AS share,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM listing_fields
GROUP BY 1, 2
