WITH $entities
SELECT kind, name_key, count(DISTINCT app_id) AS games
FROM game_names
WHERE kind IN ('developer', 'publisher', 'tag')
GROUP BY ALL
HAVING count(DISTINCT app_id) >= 0.005 * (SELECT count(*) FROM games)
