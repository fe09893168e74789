WITH $entities, $listings
SELECT app_id, title_key, first_listed, first_charted, greatest(first_listed, first_charted) AS matched_at
FROM (SELECT app_id, title_key, min(fetched_at) AS first_listed FROM listings GROUP BY ALL)
JOIN (SELECT title_key, min(received_at) AS first_charted FROM chart_rows GROUP BY ALL) USING (title_key)
WHERE title_key <> ''
