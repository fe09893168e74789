-- Without language_id, whose values are free.
WITH $entities
SELECT DISTINCT app_id, role, name_key AS language_key FROM game_names WHERE kind = 'language'
