WITH $entities
SELECT source_name, title_key, count(*) AS row_count, count(DISTINCT title) AS spellings,
    first(title ORDER BY line_no) AS example
FROM unmatched
GROUP BY ALL
