-- The history listing as twelve text fields per expense.
WITH ex AS (SELECT DISTINCT * FROM expense),
h AS (
  SELECT ex.*, c.cat_name FROM ex LEFT JOIN category c ON c.cat_id = ex.cat_id
  WHERE NOT ex.deleted
)
SELECT CAST(ex_id AS VARCHAR) AS id, ex_name AS name, CAST(cat_id AS VARCHAR) AS category_id,
       COALESCE(cat_name, '') AS category_name, CAST(u_id AS VARCHAR) AS user_id,
       CASE WHEN microsecond(addeddatetime) = 0 AND second(addeddatetime) = 0 THEN strftime(addeddatetime, '%Y-%m-%dT%H:%M')
            WHEN microsecond(addeddatetime) % 1000000 = 0 THEN strftime(addeddatetime, '%Y-%m-%dT%H:%M:%S')
            WHEN microsecond(addeddatetime) % 1000 = 0 THEN strftime(addeddatetime, '%Y-%m-%dT%H:%M:%S.%g')
            ELSE strftime(addeddatetime, '%Y-%m-%dT%H:%M:%S.%f') END AS added_date,
       CASE WHEN microsecond(lastmodificationdate) = 0 AND second(lastmodificationdate) = 0 THEN strftime(lastmodificationdate, '%Y-%m-%dT%H:%M')
            WHEN microsecond(lastmodificationdate) % 1000000 = 0 THEN strftime(lastmodificationdate, '%Y-%m-%dT%H:%M:%S')
            WHEN microsecond(lastmodificationdate) % 1000 = 0 THEN strftime(lastmodificationdate, '%Y-%m-%dT%H:%M:%S.%g')
            ELSE strftime(lastmodificationdate, '%Y-%m-%dT%H:%M:%S.%f') END AS last_mod_date,
       strftime(dateofpurchase, '%Y-%m-%d %H:%M') AS purchase_date,
       COALESCE(description, '') AS "desc", CAST(price AS VARCHAR) AS price,
       CASE WHEN deleted THEN 'true' ELSE 'false' END AS deleted,
       COALESCE(cat_name, '') AS category
FROM h
