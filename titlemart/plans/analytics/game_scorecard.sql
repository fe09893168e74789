WITH $entities
SELECT app_id, name, price_usd, owners_mid, ups / nullif(ups::HUGEINT + downs, 0) AS approval, meta_score,
    months, hours_watched, peak_share, hours_watched / nullif(owners_mid, 0) AS hours_per_owner
FROM games
JOIN (
    SELECT app_id, count(*) AS months, sum(hours_watched)::BIGINT AS hours_watched,
        max(hours_watched / nullif(site_hours, 0)) AS peak_share
    FROM facts GROUP BY app_id
) USING (app_id)
JOIN (SELECT title_key, max(meta_score) AS meta_score FROM review_entries GROUP BY ALL) USING (title_key)
