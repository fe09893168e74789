WITH $delivery
SELECT line_no AS line_id, $trim(game) AS game, $title_key(game) AS name_normalized,
    $integer(year) AS year, $integer(month) AS month, $integer(rank_in_month) AS rank_in_month,
    $integer(hours_watched) AS hours_watched, $integer(hours_streamed) AS hours_streamed,
    $integer(peak_viewers) AS peak_viewers, $integer(peak_channels) AS peak_channels,
    $integer(streamers) AS streamers, $integer(avg_viewers) AS avg_viewers,
    $integer(avg_channels) AS avg_channels, coalesce($number(avg_viewer_ratio), 0) AS avg_viewer_ratio
FROM delivered_stats
WHERE $trim(game) <> ''
