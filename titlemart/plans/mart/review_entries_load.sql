WITH $entities
SELECT app_id, platform, meta_score, user_review, summary, review_release_date
FROM games JOIN review_entries USING (title_key)
