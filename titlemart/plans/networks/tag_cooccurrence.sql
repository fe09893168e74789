WITH $entities,
tagged AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS uses
    FROM (SELECT app_id, unnest($keys(tags)) AS tag FROM games)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS games, a.uses AS games_a, b.uses AS games_b,
    count(*) * (SELECT count(DISTINCT app_id) FROM tagged) / (a.uses * b.uses) AS lift
FROM tagged AS a JOIN tagged AS b ON a.app_id = b.app_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses
