-- Longest runs of at least three consecutive months in which a user bought the same item.
WITH ex AS (SELECT DISTINCT ex_id, u_id, ex_name, dateofpurchase, price FROM expense WHERE NOT deleted),
n AS (
  SELECT u_id, lower(regexp_replace(ex_name, '^\s+|\s+$$', '', 'g')) AS name,
         CAST(date_trunc('month', dateofpurchase) AS DATE) AS month, price
  FROM ex
),
m AS (SELECT u_id, name, month, COUNT(*) AS payments, SUM(price) AS total FROM n WHERE name <> '' GROUP BY ALL),
starts AS (
  SELECT *, CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN 0 ELSE 1 END AS is_start
  FROM m WINDOW w AS (PARTITION BY u_id, name ORDER BY month)
),
runs AS (SELECT *, SUM(is_start) OVER (PARTITION BY u_id, name ORDER BY month) AS run FROM starts)
SELECT u_id, name, MIN(month) AS first_month, MAX(month) AS last_month, CAST(COUNT(*) AS INTEGER) AS months,
       CAST(SUM(payments) AS BIGINT) AS payments, CAST(SUM(total) AS DECIMAL(18,2)) AS total
FROM runs GROUP BY u_id, name, run HAVING COUNT(*) >= 3
