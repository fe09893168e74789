SELECT table_name,
    CASE
        WHEN table_name LIKE 'game\_%' ESCAPE '\' THEN list_sort(['game', table_name[6:]])
        WHEN table_name = 'viewing_month' THEN ['game', 'viewing_total']
        WHEN table_name = 'review_entry' THEN ['game']
        ELSE []
    END AS parent_tables,
    row_count
FROM ($model_counts)
