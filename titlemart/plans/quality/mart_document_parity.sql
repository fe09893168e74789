WITH $entities, $listings,
compared AS (
    SELECT app_id,
        CASE WHEN l.dump_id IS NULL THEN 'only_mart' WHEN g.line_no IS NULL THEN 'only_documents'
            ELSE 'different' END AS status,
        [field FOR field IN [
            if($count0(g.discount) <> $count0(l.discount), 'discount', NULL),
            if($keys(g.genres) <> $array_keys(l.genres), 'genres', NULL),
            if(g.title_key <> l.title_key, 'name', NULL),
            if(g.price_usd <> coalesce($decimal(l.price, 8, 2), 0), 'price', NULL),
            if(g.released IS DISTINCT FROM $date(l.release_date), 'release_date', NULL),
            if($keys(g.tags) <> $array_keys(l.tags), 'tags', NULL)
        ] IF field IS NOT NULL] AS fields
    FROM games AS g FULL JOIN current_listings AS l USING (app_id)
)
SELECT app_id, status, if(status = 'different', fields, []) AS differences
FROM compared
WHERE status <> 'different' OR len(fields) > 0
