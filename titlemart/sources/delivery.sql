decoded_lines AS (
    SELECT *, try(decode(raw_line)) AS utf8,
        coalesce(list_aggregate([chr(code) FOR code IN codes], 'string_agg', ''), '') AS latin1,
        -- The signs that Windows-1252 has for the bytes 0x80 to 0x9F; an underscore where it has none.
        coalesce(list_aggregate([
            if(code BETWEEN 128 AND 159 AND code NOT IN (129, 141, 143, 144, 157),
                substr('€_‚ƒ„…†‡ˆ‰Š‹Œ_Ž__‘’“”•–—˜™š›œ_žŸ', code - 127, 1), chr(code))
            FOR code IN codes], 'string_agg', ''), '') AS cp1252
    FROM (
        SELECT *, [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(raw_line), '..')] AS codes
        FROM source_lines
    )
),
data_lines AS (
    SELECT line_id, source_name, file_name, f,
        CASE WHEN f IS NULL THEN 'broken' WHEN len(f) < width THEN 'short'
            WHEN len(f) > width THEN 'long' ELSE 'ok' END AS status
    FROM (
        SELECT *, if(
            width IS NOT NULL AND regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+'),
            [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)],
            NULL) AS f
        FROM (
            SELECT *, regexp_replace(if(source_name = 'monthly_stats', cp1252, utf8), '\r\z', '') AS line,
                CASE source_name WHEN 'catalogue' THEN 40 WHEN 'monthly_stats' THEN 12
                    WHEN 'monthly_totals' THEN 9 WHEN 'critic_reviews' THEN 6 END AS width
            FROM decoded_lines
            WHERE line_pos > 1
        )
    )
),
delivered_catalogue (
    line_no, status, app_id, name, release_date, estimated_owners, peak_ccu, required_age, price,
    discount, dlc_count, about_the_game, supported_languages, full_audio_languages, reviews,
    header_image, website, support_url, support_email, windows, mac, linux, critic_score, critic_url,
    user_score, positive, negative, score_rank, achievements, recommendations, notes,
    avg_playtime_forever, avg_playtime_two_weeks, median_playtime_forever, median_playtime_two_weeks,
    developers, publishers, categories, genres, tags, screenshots, movies
) AS (
    SELECT line_id, status, f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12],
        f[13], f[14], f[15], f[16], f[17], f[18], f[19], f[20], f[21], f[22], f[23], f[24], f[25], f[26],
        f[27], f[28], f[29], f[30], f[31], f[32], f[33], f[34], f[35], f[36], f[37], f[38], f[39], f[40]
    FROM data_lines WHERE source_name = 'catalogue'
),
delivered_stats (
    line_no, rank_in_month, game, month, year, hours_watched, hours_streamed, peak_viewers,
    peak_channels, streamers, avg_viewers, avg_channels, avg_viewer_ratio
) AS (
    SELECT line_id, f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12]
    FROM data_lines WHERE source_name = 'monthly_stats' AND status <> 'broken'
),
delivered_totals (
    line_no, year, month, hours_watched, avg_viewers, peak_viewers, streams, avg_channels,
    games_streamed, viewer_ratio
) AS (
    SELECT line_id, f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9]
    FROM data_lines WHERE source_name = 'monthly_totals' AND status <> 'broken'
),
delivered_reviews (line_no, name, platform, release_date, summary, meta_score, user_review) AS (
    SELECT line_id, f[1], f[2], f[3], f[4], f[5], f[6]
    FROM data_lines WHERE source_name = 'critic_reviews' AND status <> 'broken'
)
