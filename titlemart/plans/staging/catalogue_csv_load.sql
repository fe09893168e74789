WITH $delivery
SELECT line_no AS line_id, * EXCLUDE (line_no) FROM delivered_catalogue
