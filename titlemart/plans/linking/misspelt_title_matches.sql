WITH $entities
SELECT source_name, u.title_key, app_id, g.title_key AS store_key
FROM (SELECT DISTINCT source_name, title_key FROM unmatched WHERE title_key <> '') AS u
JOIN games AS g
    ON regexp_replace(u.title_key, '[^0-9]', '', 'g') = regexp_replace(g.title_key, '[^0-9]', '', 'g')
WHERE g.title_key <> '' AND abs(length(u.title_key) - length(g.title_key)) <= 1
    AND levenshtein(u.title_key, g.title_key) = 1
