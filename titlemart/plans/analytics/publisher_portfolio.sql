WITH $entities,
published AS (SELECT *, unnest($keys(publishers)) AS publisher FROM games),
viewing AS (
    SELECT publisher, count(DISTINCT title_key) AS titles, sum(hours_watched) AS hours
    FROM (SELECT DISTINCT publisher, title_key FROM published) JOIN chart_entries USING (title_key)
    GROUP BY publisher
)
SELECT publisher, count(*) AS games, len(list_distinct(flatten(list($keys(developers))))) AS developers,
    min(released) AS first_release, max(released) AS last_release, median(price_usd::DOUBLE) AS median_price,
    sum(ups) / nullif(sum(ups) + sum(downs), 0) AS approval, coalesce(max(titles), 0) AS charted_titles,
    coalesce(max(hours), 0)::BIGINT AS hours_watched
FROM published LEFT JOIN viewing USING (publisher)
GROUP BY publisher
