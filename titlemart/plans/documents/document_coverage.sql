WITH $entities, $listings,
arrays AS (
    SELECT unnest(['developers', 'publishers', 'genres', 'categories', 'tags', 'supported_languages',
        'full_audio_languages', 'reviews', 'timeline']) AS array_name
),
lengths AS (
    SELECT field AS array_name, len(elements) AS size FROM current_fields
    WHERE field NOT IN ('reviews', 'timeline')
    UNION ALL
    SELECT if(source_name = 'monthly_stats', 'timeline', 'reviews'), count(*)
    FROM current_listings JOIN linked_titles USING (title_key)
    WHERE title_key <> ''
    GROUP BY app_id, source_name
)
SELECT array_name, (SELECT count(*) FROM current_listings) AS documents,
    count(*) FILTER (size > 0) AS filled, coalesce(sum(size), 0)::BIGINT AS elements,
    coalesce(max(size), 0) AS longest
FROM arrays LEFT JOIN lengths USING (array_name)
GROUP BY array_name
