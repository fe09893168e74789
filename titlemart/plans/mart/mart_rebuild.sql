WITH $entities,
kinds AS (SELECT unnest(['developer', 'publisher', 'genre', 'category', 'tag', 'language']) AS kind),
links AS (FROM kinds LEFT JOIN (SELECT DISTINCT kind, role, app_id, name_key FROM game_names) USING (kind))
SELECT 'game' AS table_name, count(*) AS row_count, count(*) AS app_ids FROM games
UNION ALL SELECT kind, count(DISTINCT name_key), NULL FROM links GROUP BY kind
UNION ALL SELECT 'game_' || kind, count(app_id), count(DISTINCT app_id) FROM links GROUP BY kind
UNION ALL SELECT 'platform', 3, NULL
UNION ALL SELECT 'game_platform', count(*), count(DISTINCT app_id) FROM games, unnest(systems)
UNION ALL SELECT 'viewing_total', count(*), NULL FROM totals
UNION ALL SELECT 'viewing_month', count(*), count(DISTINCT app_id) FROM facts
UNION ALL SELECT 'review_entry', count(*), count(DISTINCT app_id)
    FROM games JOIN review_entries USING (title_key)
