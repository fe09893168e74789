WITH $entities, $listings
SELECT 'catalogue_json' AS source_name, (SELECT count(*) FROM catalogue_json) AS rows_read,
    count(*) AS documents, count(DISTINCT nullif(title_key, '')) AS title_keys,
    count(*) FILTER (title_key = '') AS empty_keys
FROM current_listings
UNION ALL
SELECT 'monthly_stats', count(*), count(*) FILTER ($trim(game) <> ''),
    count(DISTINCT nullif(title_key, '')), count(*) FILTER ($trim(game) <> '' AND title_key = '')
FROM chart_rows
UNION ALL
SELECT 'critic_reviews', count(*), count(*) FILTER ($trim(name) <> ''),
    count(DISTINCT nullif(title_key, '')), count(*) FILTER ($trim(name) <> '' AND title_key = '')
FROM review_rows
UNION ALL
SELECT 'monthly_totals', count(*),
    count(*) FILTER ($integer(year) IS NOT NULL AND $integer(month) IS NOT NULL), NULL, NULL
FROM monthly_totals
