-- Price index per user and year over items bought that year and the year before.
WITH ex AS (SELECT DISTINCT ex_id, u_id, ex_name, price, dateofpurchase FROM expense WHERE NOT deleted AND price > 0),
i AS (
  SELECT u_id, lower(regexp_replace(ex_name, '^\s+|\s+$$', '', 'g')) AS item,
         CAST(year(dateofpurchase) AS INTEGER) AS year, COUNT(*) AS n, SUM(price) AS total
  FROM ex GROUP BY 1, 2, 3
),
m AS (
  SELECT c.u_id, c.year, COUNT(*) AS items, CAST(SUM(c.total) AS DECIMAL(18,2)) AS spend,
         SUM(c.n * (CAST(p.total AS DOUBLE) / p.n)) AS spend_at_old_prices
  FROM i c JOIN i p ON p.u_id = c.u_id AND p.item = c.item AND p.year = c.year - 1
  WHERE c.item <> '' GROUP BY 1, 2
)
SELECT *, 100 * CAST(spend AS DOUBLE) / spend_at_old_prices AS price_index FROM m
