WITH $listings,
written AS (
    SELECT app_id, member.key AS tag, member.value ->> '$' AS figure
    FROM (FROM current_fields WHERE field = 'tags' AND type = 'OBJECT') AS tags,
        json_each(tags.value) AS member
    QUALIFY row_number() OVER (PARTITION BY app_id, member.key ORDER BY member.id DESC) = 1
),
counted AS (SELECT app_id, tag, $count(figure) AS votes FROM written WHERE votes IS NOT NULL)
SELECT *, votes / nullif(sum(votes) OVER (PARTITION BY app_id), 0) AS share,
    row_number() OVER (PARTITION BY app_id ORDER BY votes DESC, tag)::INT AS position
FROM counted
