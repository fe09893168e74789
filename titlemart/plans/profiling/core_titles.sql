WITH $entities
SELECT *, row_number() OVER (ORDER BY title_key) <= 15 AS is_example
FROM (SELECT title_key, count(*) AS store_rows FROM catalogue_rows GROUP BY ALL)
JOIN (SELECT title_key, count(*) AS chart_rows FROM chart_rows GROUP BY ALL) USING (title_key)
JOIN (SELECT title_key, count(*) AS review_rows FROM review_rows GROUP BY ALL) USING (title_key)
WHERE title_key <> ''
