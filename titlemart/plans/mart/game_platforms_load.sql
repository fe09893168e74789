WITH $entities
SELECT app_id, unnest(systems) AS platform_name FROM games
