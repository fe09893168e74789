WITH RECURSIVE $entities, $studio_web,
reached (studio, origin) AS (
    SELECT studio, studio FROM studios
    WHERE studio NOT IN (SELECT studio FROM partnerships WHERE partner < studio)
    UNION
    SELECT partner, origin FROM reached JOIN partnerships USING (studio) WHERE origin < partner
)
SELECT studio, network, count(*) OVER (PARTITION BY network) AS network_size,
    coalesce(partners, 0) AS partners
FROM (SELECT studio, min(origin) AS network FROM reached GROUP BY studio)
LEFT JOIN (SELECT studio, count(*) AS partners FROM partnerships GROUP BY studio) USING (studio)
