WITH $entities, $listings
SELECT app_id, count(*) FILTER (received_at >= TIMESTAMP '2024-07-01') AS added,
    list(
        {year: $integer(year), month: $integer(month), rank: $integer(rank_in_month),
            hours_watched: $integer(hours_watched), peak_viewers: $integer(peak_viewers)}
        ORDER BY $integer(year) NULLS FIRST, $integer(month) NULLS FIRST, line_no
    ) AS timeline
FROM current_listings JOIN chart_rows USING (title_key)
WHERE title_key <> ''
GROUP BY app_id
HAVING added > 0
