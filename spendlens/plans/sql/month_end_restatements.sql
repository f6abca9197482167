-- User-months with live expenses entered in a later month than that of the purchase.
WITH ex AS (
  SELECT DISTINCT ex_id, u_id, price, CAST(date_trunc('month', dateofpurchase) AS DATE) AS month_start,
         addeddatetime >= date_trunc('month', dateofpurchase) + INTERVAL 1 MONTH AS late
  FROM expense WHERE NOT deleted
)
SELECT u_id, month_start,
       CAST(COALESCE(SUM(price) FILTER (NOT late), 0) AS DECIMAL(18,2)) AS total_at_close,
       COUNT(*) FILTER (late) AS late_entries,
       CAST(SUM(price) FILTER (late) AS DECIMAL(18,2)) AS late_total,
       CAST(SUM(price) AS DECIMAL(18,2)) AS total_now
FROM ex GROUP BY 1, 2 HAVING COUNT(*) FILTER (late) > 0
