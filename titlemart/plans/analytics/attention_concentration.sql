WITH $entities,
ranked AS (
    SELECT period, year, month, hours_watched::HUGEINT AS x,
        row_number() OVER (PARTITION BY period ORDER BY hours_watched) AS i,
        count(*) OVER (PARTITION BY period) AS n, nullif(sum(hours_watched) OVER (PARTITION BY period), 0) AS s
    FROM chart_entries
)
SELECT r.year, r.month, count(*) AS titles, sum(x)::BIGINT AS hours_watched,
    sum(x) FILTER (i > n - 10) / max(s) AS top10_share, sum((x / s) ** 2) AS hhi,
    sum((2 * i - n - 1) * x) / max(n * s) AS gini, sum(x) / nullif(max(site_hours), 0) AS coverage
FROM ranked AS r LEFT JOIN totals USING (period)
GROUP BY ALL
