WITH RECURSIVE $entities,
credits AS (SELECT DISTINCT app_id, title_key, name_key FROM game_names WHERE kind = 'developer' AND title_key <> ''),
links AS (
    SELECT a.app_id, b.app_id AS relative
    FROM credits AS a JOIN credits AS b USING (name_key)
    WHERE starts_with(a.title_key || ' ', b.title_key || ' ') OR starts_with(b.title_key, a.title_key || ' ')
),
reached (app_id, origin) AS (
    SELECT app_id, app_id FROM games
    UNION
    SELECT relative, origin FROM reached JOIN links USING (app_id) WHERE origin < relative
)
SELECT app_id, series_id, count(*) OVER series AS series_size, min(released) OVER series AS first_release
FROM (SELECT app_id, min(origin) AS series_id FROM reached GROUP BY app_id) JOIN games USING (app_id)
WINDOW series AS (PARTITION BY series_id)
