WITH $entities
SELECT year(period)::INT AS year, month(period)::INT AS month, site_hours AS total_hours_watched,
    $count0(avg_viewers) AS total_avg_viewers, $count0(peak_viewers) AS total_peak_viewers,
    $count0(streams) AS total_streams, $count0(avg_channels) AS total_avg_channels,
    $count0(games_streamed) AS games_streamed,
    coalesce($decimal(viewer_ratio, 10, 2), 0)::DECIMAL(10, 2) AS viewer_ratio
FROM totals
