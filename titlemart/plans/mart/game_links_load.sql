-- Without name_id, whose values are free.
WITH $entities
SELECT DISTINCT app_id, kind, name_key FROM game_names WHERE kind <> 'language'
