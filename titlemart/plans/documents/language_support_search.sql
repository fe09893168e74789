WITH $listings
SELECT app_id, name,
    list_sort(list_intersect($array_keys(full_audio), ['ostrani', 'velmish'])) AS voiced,
    len($array_keys(supported))::INT AS supported_count
FROM current_listings
WHERE len(voiced) > 0 AND list_has_all($array_keys(supported), ['ostrani', 'velmish'])
