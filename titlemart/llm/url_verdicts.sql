-- The parts of each URL and its site rule; without a rule, the verdict is the vocabulary's.
WITH parts AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        [
            ['www.example.com', '/en/'], ['example.com', '/en/'], ['net', '/es/'], ['net', '/fr/'],
            ['com', '/']
        ] AS longest_first
    FROM pages
)
SELECT page_id, host, path,
    [site[1] || site[2] FOR site IN longest_first
        IF ends_with('.' || host, '.' || site[1]) AND starts_with(path, site[2])][1] AS rule
FROM parts
