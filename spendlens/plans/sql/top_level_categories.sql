-- Categories without a parent.
SELECT cat_id, cat_name FROM category WHERE cat_superior_cat_id IS NULL
