WITH $entities
SELECT * EXCLUDE (title_key, period, line_no, received_at, site_hours) FROM facts
