WITH $entities,
documents AS (
    SELECT line_no, year(period)::INT AS year, month(period)::INT AS month,
        coalesce($integer(hours_watched), 0) AS total_hours_watched,
        coalesce($integer(avg_viewers), 0) AS total_avg_viewers,
        coalesce($integer(peak_viewers), 0) AS total_peak_viewers,
        coalesce($integer(streams), 0) AS total_streams,
        coalesce($integer(avg_channels), 0) AS total_avg_channels,
        coalesce($integer(games_streamed), 0) AS games_streamed,
        coalesce($number(viewer_ratio), 0) AS viewer_ratio
    FROM totals_rows
    WHERE period IS NOT NULL
)
SELECT * EXCLUDE (line_no)
FROM documents
WHERE least(total_hours_watched, total_avg_viewers, total_peak_viewers, total_streams,
    total_avg_channels, games_streamed, viewer_ratio) >= 0
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY line_no DESC) = 1
