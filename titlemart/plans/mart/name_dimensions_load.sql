-- Without name_id, whose values are free.
WITH $entities
SELECT kind, name_key, min(spelling) AS name, count(DISTINCT spelling) AS spellings,
    count(DISTINCT app_id) AS games
FROM game_names
GROUP BY ALL
