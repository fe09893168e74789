WITH $entities
SELECT app_id, year, month, hours_watched, site_hours AS total_hours_watched,
    hours_watched / nullif(site_hours, 0) AS share
FROM facts
