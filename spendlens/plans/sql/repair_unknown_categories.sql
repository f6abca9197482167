-- The category usually given to the name of each expense whose own category doesn't exist.
WITH ex AS (
  SELECT DISTINCT ex_id, u_id, cat_id, deleted, lower(regexp_replace(ex_name, '^\s+|\s+$$', '', 'g')) AS name,
         cat_id IN (SELECT cat_id FROM category) AS known
  FROM expense
),
counts AS (SELECT u_id, name, cat_id, COUNT(*) AS n FROM ex WHERE known AND NOT deleted AND name <> '' GROUP BY ALL),
own AS (
  SELECT u_id, name, cat_id AS own FROM counts
  QUALIFY row_number() OVER (PARTITION BY u_id, name ORDER BY n DESC, cat_id) = 1
),
common AS (
  SELECT name, cat_id AS common FROM (SELECT name, cat_id, SUM(n) AS n FROM counts GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, cat_id) = 1
)
SELECT ex.ex_id, ex.u_id, ex.cat_id AS old_cat_id, COALESCE(own.own, common.common) AS new_cat_id
FROM ex JOIN common USING (name) LEFT JOIN own ON own.u_id = ex.u_id AND own.name = ex.name
WHERE NOT ex.known
