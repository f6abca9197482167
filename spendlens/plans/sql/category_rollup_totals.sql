-- Live spending per user and category including all descendants at any depth.
WITH RECURSIVE edges AS (
  SELECT cat_id AS child, cat_superior_cat_id AS parent FROM category
  WHERE cat_superior_cat_id IN (SELECT cat_id FROM category)
),
walk(descendant_id, ancestor_id, path) AS (
  SELECT cat_id, cat_id, [cat_id] FROM category
  UNION ALL
  SELECT w.descendant_id, e.parent, list_append(w.path, e.parent)
  FROM walk w JOIN edges e ON e.child = w.ancestor_id
  WHERE NOT list_contains(w.path, e.parent)
),
ex AS (SELECT DISTINCT ex_id, u_id, cat_id, price FROM expense WHERE NOT deleted)
SELECT ex.u_id, w.ancestor_id AS cat_id, CAST(SUM(ex.price) AS DECIMAL(18,2)) AS total
FROM ex JOIN walk w ON w.descendant_id = ex.cat_id
GROUP BY 1, 2
