credits AS (
    SELECT DISTINCT app_id, name_key AS studio FROM game_names WHERE kind IN ('developer', 'publisher')
),
studios AS (SELECT studio, count(*) AS games FROM credits GROUP BY studio),
partnerships AS (
    SELECT a.studio, b.studio AS partner, count(*) AS weight
    FROM credits AS a JOIN credits AS b ON a.app_id = b.app_id AND a.studio <> b.studio
    GROUP BY ALL
)
