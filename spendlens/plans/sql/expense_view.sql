-- Every distinct expense with its category name and parent id (NULL when unknown).
WITH ex AS (SELECT DISTINCT * FROM expense)
SELECT ex.*, c.cat_name, c.cat_superior_cat_id
FROM ex LEFT JOIN category c ON c.cat_id = ex.cat_id
