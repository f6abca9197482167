-- Direct children of every category.
SELECT cat_superior_cat_id AS parent_id, cat_id, cat_name FROM category
WHERE cat_superior_cat_id IS NOT NULL
