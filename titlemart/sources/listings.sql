checked_dumps AS (
    -- DuckDB also accepts trailing commas, which JSON does not.
    SELECT *, json_valid(body) AND $trim(body) LIKE '{%'
        AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]') AS readable
    FROM catalogue_json
),
raw_listings AS (
    SELECT dump_id, fetched_at, $integer(member.key) AS app_id, member.value AS listing
    FROM checked_dumps, json_each(if(readable, body, '{}')) AS member
    WHERE app_id IS NOT NULL AND member.type = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY dump_id, app_id ORDER BY member.id DESC) = 1
),
listing_fields AS (
    SELECT dump_id, app_id, fetched_at, member.key AS field, member.type, member.value,
        if(member.type IN ('OBJECT', 'ARRAY'), NULL, member.value ->> '$') AS text,
        CASE
            WHEN member.type = 'ARRAY' THEN [
                if(json_type(element) IN ('OBJECT', 'ARRAY'), NULL, element ->> '$')
                FOR element IN json_extract(member.value, '$[*]')]
            WHEN member.type = 'OBJECT' AND member.key = 'tags' THEN list_filter(
                json_keys(member.value),
                lambda tag, place: list_position(json_keys(member.value), tag) = place)
        END AS elements
    FROM raw_listings, json_each(listing) AS member
    QUALIFY row_number() OVER (PARTITION BY dump_id, app_id, member.key ORDER BY member.id DESC) = 1
),
listings AS (
    SELECT *, $title_key(name) AS title_key
    FROM (
        SELECT dump_id, app_id, fetched_at,
            max(text) FILTER (field = 'name') AS name,
            max(text) FILTER (field = 'release_date') AS release_date,
            max(text) FILTER (field = 'price') AS price,
            max(text) FILTER (field = 'discount') AS discount,
            max(text) FILTER (field = 'positive') AS positive,
            max(text) FILTER (field = 'required_age') AS required_age,
            coalesce(max(elements) FILTER (field = 'tags'), []) AS tags,
            coalesce(max(elements) FILTER (field = 'genres'), []) AS genres,
            coalesce(max(elements) FILTER (field = 'supported_languages'), []) AS supported,
            coalesce(max(elements) FILTER (field = 'full_audio_languages'), []) AS full_audio
        FROM raw_listings LEFT JOIN listing_fields USING (dump_id, app_id, fetched_at)
        GROUP BY ALL
    )
),
current_listings AS (
    FROM listings
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, dump_id DESC) = 1
),
current_fields AS (FROM listing_fields SEMI JOIN current_listings USING (dump_id, app_id))
