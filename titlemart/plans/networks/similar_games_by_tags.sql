-- All similar pairs, of which the query may miss a few.
WITH $entities,
tagged AS (
    SELECT app_id, len(tag_keys) AS size, unnest(tag_keys) AS tag
    FROM (SELECT app_id, $keys(tags) AS tag_keys FROM games)
    WHERE len(tag_keys) >= 10
)
SELECT a.app_id AS app_id_a, b.app_id AS app_id_b, count(*)::INT AS shared_tags,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM tagged AS a JOIN tagged AS b ON a.tag = b.tag AND a.app_id < b.app_id
GROUP BY a.app_id, b.app_id, a.size, b.size
HAVING similarity >= 0.8
