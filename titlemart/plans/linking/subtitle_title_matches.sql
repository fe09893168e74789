WITH $entities
SELECT source_name, title_key, store_key, title_key[length(store_key) + 2:] AS suffix, games, app_id
FROM (SELECT DISTINCT source_name, title_key FROM unmatched)
JOIN (SELECT title_key AS store_key, count(*) AS games, min(app_id) AS app_id FROM games GROUP BY ALL)
    ON contains(store_key, ' ') AND starts_with(title_key, store_key || ' ')
QUALIFY row_number() OVER (PARTITION BY source_name, title_key ORDER BY length(store_key) DESC) = 1
