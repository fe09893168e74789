catalogue_rows AS (
    SELECT *,
        if(low IS NOT NULL AND high IS NOT NULL, low, NULL) AS owners_min,
        if(low IS NOT NULL AND high IS NOT NULL, high, NULL) AS owners_max
    FROM (
        SELECT *, $count(low_text) AS low, if(len(bounds) = 2, $count(high_text), NULL) AS high
        FROM (
            SELECT *, $title_key(name) AS title_key,
                if(regexp_full_match(app_id, '[0-9]+'), try_cast(app_id AS BIGINT), NULL) AS id,
                string_split(estimated_owners, ' - ') AS bounds,
                bounds[1] AS low_text, bounds[2] AS high_text
            FROM catalogue
        )
    )
),
games AS (
    SELECT * EXCLUDE (app_id), id AS app_id, $date(release_date) AS released,
        coalesce($decimal(price, 8, 2), 0)::DECIMAL(8, 2) AS price_usd,
        $count0(positive) AS ups, $count0(negative) AS downs,
        (owners_min::HUGEINT + owners_max) / 2 AS owners_mid,
        [system FOR system IN [
            if(lower($trim(windows)) = 'true', 'Windows', NULL),
            if(lower($trim(mac)) = 'true', 'Mac', NULL),
            if(lower($trim(linux)) = 'true', 'Linux', NULL)
        ] IF system IS NOT NULL] AS systems
    FROM catalogue_rows
    WHERE id IS NOT NULL AND $count0(discount) <= 100 AND coalesce(owners_min <= owners_max, true)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
),
game_names AS (
    SELECT *, $name_key(spelling) AS name_key
    FROM (
        SELECT app_id, title_key, listed.kind, listed.role, unnest(listed.spellings) AS spelling
        FROM (
            SELECT app_id, title_key, unnest([
                {kind: 'developer', role: '', spellings: $list(developers)},
                {kind: 'publisher', role: '', spellings: $list(publishers)},
                {kind: 'genre', role: '', spellings: $list(genres)},
                {kind: 'category', role: '', spellings: $list(categories)},
                {kind: 'tag', role: '', spellings: $list(tags)},
                {kind: 'language', role: 'supported', spellings: $language_list(supported_languages)},
                {kind: 'language', role: 'full_audio', spellings: $language_list(full_audio_languages)}
            ]) AS listed
            FROM games
        )
    )
),
chart_rows AS (
    SELECT *, $title_key(game) AS title_key, $period(year, month) AS period FROM monthly_stats
),
chart_figures AS (
    SELECT title_key, period, line_no, received_at,
        year(period)::INT AS year, month(period)::INT AS month,
        $count0(rank_in_month) AS rank_in_month, $count0(hours_watched) AS hours_watched,
        $count0(hours_streamed) AS hours_streamed, $count0(peak_viewers) AS peak_viewers,
        $count0(peak_channels) AS peak_channels, $count0(streamers) AS streamers,
        $count0(avg_viewers) AS avg_viewers, $count0(avg_channels) AS avg_channels,
        coalesce($decimal(avg_viewer_ratio, 10, 2), 0)::DECIMAL(10, 2) AS avg_viewer_ratio
    FROM chart_rows
    WHERE title_key <> '' AND period IS NOT NULL
),
chart_entries AS (
    FROM chart_figures QUALIFY row_number() OVER (PARTITION BY title_key, period ORDER BY line_no) = 1
),
totals_rows AS (SELECT *, $period(year, month) AS period FROM monthly_totals),
totals AS (
    SELECT *, $count0(hours_watched) AS site_hours
    FROM totals_rows
    WHERE period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY period ORDER BY line_no) = 1
),
facts AS (
    SELECT games.app_id, chart_entries.*, totals.site_hours
    FROM chart_entries JOIN games USING (title_key) JOIN totals USING (period)
),
review_rows AS (
    SELECT *, $title_key(name) AS title_key, $name_key(platform) AS platform_key FROM critic_reviews
),
review_entries AS (
    SELECT title_key, platform_key, line_no, $trim(platform) AS platform,
        $count(meta_score)::INT AS meta_score, $decimal(user_review, 3, 1) AS user_review,
        nullif(summary, '') AS summary, $date(release_date) AS review_release_date
    FROM (
        FROM review_rows
        WHERE title_key <> '' AND $count0(meta_score) <= 100
            AND coalesce($number(user_review), 0) BETWEEN 0 AND 10
        QUALIFY row_number() OVER (PARTITION BY title_key, platform_key ORDER BY line_no) = 1
    )
),
linked_titles AS (
    SELECT 'monthly_stats' AS source_name, line_no, game AS title, title_key FROM chart_rows
    UNION ALL
    SELECT 'critic_reviews', line_no, name, title_key FROM review_rows
),
unmatched AS (
    FROM linked_titles WHERE title_key = '' OR title_key NOT IN (SELECT title_key FROM games)
)
