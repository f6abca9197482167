-- Category and theme names with their id when exactly one row holds the name.
SELECT 'category' AS kind, cat_name AS name,
       CASE WHEN COUNT(*) = 1 THEN MIN(cat_id) END AS resolved_id, COUNT(*) AS matches
FROM category GROUP BY cat_name
UNION ALL
SELECT 'theme', col_name, CASE WHEN COUNT(*) = 1 THEN MIN(col_id) END, COUNT(*)
FROM colors GROUP BY col_name
