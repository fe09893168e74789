SELECT *
FROM (
    SELECT 'catalogue' AS source_name, line_no, release_date FROM catalogue
    UNION ALL SELECT 'critic_reviews', line_no, release_date FROM critic_reviews
)
WHERE $trim(release_date) <> '' AND $date(release_date) IS NULL
