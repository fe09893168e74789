WITH $delivery
SELECT line_no AS line_id, $integer(year) AS year, $integer(month) AS month,
    coalesce($integer(hours_watched), 0) AS total_hours_watched,
    coalesce($integer(avg_viewers), 0) AS total_avg_viewers,
    coalesce($integer(peak_viewers), 0) AS total_peak_viewers,
    coalesce($integer(streams), 0) AS total_streams,
    coalesce($integer(avg_channels), 0) AS total_avg_channels,
    coalesce($integer(games_streamed), 0) AS games_streamed,
    coalesce($number(viewer_ratio), 0) AS viewer_ratio
FROM delivered_totals
WHERE $integer(year) IS NOT NULL AND $integer(month) IS NOT NULL
