WITH $entities
SELECT title_key, platform, meta_score, user_review, max(meta_score) OVER title AS max_meta_score,
    count(*) OVER title AS platforms
FROM review_entries
WINDOW title AS (PARTITION BY title_key)
QUALIFY row_number() OVER (
    PARTITION BY title_key ORDER BY platform_key = 'pc' DESC, meta_score DESC NULLS LAST, line_no) = 1
