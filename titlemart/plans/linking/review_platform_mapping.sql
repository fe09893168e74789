WITH aliases AS (
    SELECT $name_key(spelling) AS alias_key, first($trim(platform_name) ORDER BY line_no) AS standard
    FROM platform_aliases
    WHERE $trim(spelling) <> '' AND $trim(platform_name) <> ''
    GROUP BY 1
)
SELECT line_no, r.platform AS raw_platform, coalesce(standard, $trim(r.platform)) AS platform,
    standard IS NOT NULL AS mapped
FROM critic_reviews AS r LEFT JOIN aliases ON alias_key = $name_key(r.platform)
