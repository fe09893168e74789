WITH $entities, $listings,
shares AS (
    SELECT app_id, period, $count(chart_rows.hours_watched) / nullif(site_hours, 0) AS share
    FROM current_listings JOIN chart_rows USING (title_key) LEFT JOIN totals USING (period)
    WHERE title_key <> '' AND period IS NOT NULL
)
SELECT app_id, year(period)::INT AS year, count(*) AS entries, count(share) AS rated,
    avg(share) AS mean_share, max(share) AS peak_share,
    (first(month(period) ORDER BY share DESC, period) FILTER (share IS NOT NULL))::INT AS peak_month
FROM shares
GROUP BY ALL
