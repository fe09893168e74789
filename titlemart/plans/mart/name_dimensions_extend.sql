-- Without previous_id and name_id, whose values are free.
WITH $entities, $listings,
elements AS (
    SELECT unnest(elements) AS element,
        CASE WHEN field LIKE '%languages' THEN 'language' WHEN field = 'categories' THEN 'category'
            ELSE field[:-2] END AS kind
    FROM current_fields
    WHERE field IN ('developers', 'publishers', 'genres', 'categories', 'tags', 'supported_languages',
        'full_audio_languages')
),
crawled AS (
    SELECT kind, unnest(if(kind = 'language', $language_list(element), $list(element))) AS spelling
    FROM elements
)
SELECT kind, name_key, bool_and(is_new) AS is_new
FROM (
    SELECT kind, name_key, false AS is_new FROM game_names
    UNION ALL SELECT kind, $name_key(spelling), true FROM crawled
)
GROUP BY ALL
