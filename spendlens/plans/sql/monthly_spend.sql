-- Live spending per user and purchase month within [start, 1st of the month after end).
WITH ex AS (SELECT DISTINCT * FROM expense)
SELECT u_id, CAST(date_trunc('month', dateofpurchase) AS DATE) AS month_start,
       CAST(SUM(price) AS DECIMAL(18,2)) AS total
FROM ex
WHERE NOT deleted
  AND dateofpurchase >= TIMESTAMP '${start}'
  AND dateofpurchase < date_trunc('month', TIMESTAMP '${end}') + INTERVAL 1 MONTH
GROUP BY 1, 2
