WITH $entities
SELECT e.title_key, e.year, e.month, e.hours_watched, median(past.hours_watched::DOUBLE) AS baseline,
    e.hours_watched / baseline AS factor
FROM chart_entries AS e
JOIN chart_entries AS past
    ON past.title_key = e.title_key AND date_diff('month', past.period, e.period) BETWEEN 1 AND 6
GROUP BY e.title_key, e.year, e.month, e.hours_watched
HAVING count(*) >= 3 AND baseline > 0 AND e.hours_watched >= 3 * baseline
