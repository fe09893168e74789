WITH $entities,
judged AS (
    SELECT $count0(hours_watched) AS hours, games,
        CASE WHEN row_number() OVER (PARTITION BY line_no) > 1 THEN 'resent'
            WHEN title_key = '' THEN 'no_title'
            WHEN period IS NULL THEN 'no_period'
            WHEN line_no > min(line_no) OVER (PARTITION BY title_key, period) THEN 'superseded'
            WHEN games IS NULL THEN 'no_game'
            WHEN period NOT IN (SELECT period FROM totals) THEN 'no_total'
            ELSE 'loaded' END AS outcome
    FROM chart_rows
    LEFT JOIN (SELECT title_key, count(*) AS games FROM games GROUP BY ALL) USING (title_key)
)
SELECT outcome, count(hours) AS row_count, coalesce(sum(hours), 0)::BIGINT AS hours_watched,
    coalesce(sum(games) FILTER (outcome = 'loaded'), 0)::BIGINT AS facts
FROM unnest(['resent', 'no_title', 'no_period', 'superseded', 'no_game', 'no_total', 'loaded'])
    AS outcomes (outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
