WITH $entities,
store AS (SELECT DISTINCT title_key FROM catalogue_rows WHERE title_key <> ''),
chart AS (SELECT DISTINCT title_key FROM chart_rows WHERE title_key <> ''),
reviewed AS (SELECT DISTINCT title_key FROM review_rows WHERE title_key <> ''),
sizes AS (
    SELECT 'store' AS title_set, count(*) AS titles, NULL AS whole FROM store
    UNION ALL SELECT 'chart', count(*), NULL FROM chart
    UNION ALL SELECT 'reviews', count(*), NULL FROM reviewed
    UNION ALL SELECT 'store_chart', count(*), (SELECT greatest(count(*), 1) FROM chart)
        FROM (FROM store INTERSECT FROM chart)
    UNION ALL SELECT 'store_reviews', count(*), (SELECT greatest(count(*), 1) FROM reviewed)
        FROM (FROM store INTERSECT FROM reviewed)
    UNION ALL SELECT 'all_three', count(*), NULL
        FROM (FROM store INTERSECT FROM chart INTERSECT FROM reviewed)
)
SELECT title_set, titles, ((titles * 2000 + whole) // (2 * whole) * 0.1)::DECIMAL(4, 1) AS matched_pct
FROM sizes
