WITH $entities
SELECT received_at::DATE AS received_day, count(DISTINCT line_no) AS lines,
    count(*) - count(DISTINCT line_no) AS resent, count(DISTINCT line_no) FILTER (title_key = '') AS no_title,
    count(DISTINCT line_no) FILTER (period IS NULL) AS no_period,
    count(DISTINCT line_no) FILTER (delay > 1) AS late, max(delay)::INT AS max_delay
FROM (SELECT *, date_diff('month', period, received_at) AS delay FROM chart_rows)
GROUP BY 1
