WITH $delivery,
earlier AS (SELECT table_name, row_count AS rows_before FROM ($model_counts)),
-- Shifted by 2^64, every delivered line follows all staged rows.
catalogue AS (
    FROM main.catalogue UNION ALL BY NAME
    SELECT * REPLACE (line_no + (1::HUGEINT << 64) AS line_no) FROM delivered_catalogue
),
monthly_stats AS (
    FROM main.monthly_stats UNION ALL BY NAME
    SELECT * REPLACE (line_no + (1::HUGEINT << 64) AS line_no) FROM delivered_stats
),
monthly_totals AS (
    FROM main.monthly_totals UNION ALL BY NAME
    SELECT * REPLACE (line_no + (1::HUGEINT << 64) AS line_no) FROM delivered_totals
),
critic_reviews AS (
    FROM main.critic_reviews UNION ALL BY NAME
    SELECT * REPLACE (line_no + (1::HUGEINT << 64) AS line_no) FROM delivered_reviews
)
SELECT table_name, rows_before, row_count AS rows_after
FROM earlier JOIN ($model_counts) USING (table_name)
