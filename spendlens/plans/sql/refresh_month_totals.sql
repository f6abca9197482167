-- Live spending per user and month after all delete requests and accepted submissions.
WITH p AS (
  SELECT s.seq,
         CASE WHEN regexp_full_match(s.user_id, '[+-]?[0-9]+') THEN TRY_CAST(s.user_id AS BIGINT) END AS uid,
         s.name,
         CASE WHEN regexp_full_match(s.amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(s.amount AS DECIMAL(18,2)) END AS price,
         CASE WHEN regexp_full_match(s.purchaseDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
              THEN TRY_STRPTIME(s.purchaseDate, '%Y-%m-%dT%H:%M') END AS dop,
         CASE WHEN regexp_full_match(s.category, '[+-]?[0-9]+') THEN TRY_CAST(s.category AS INTEGER) END AS cat,
         NULLIF(s.description, '') AS descr
  FROM expense_submissions s
),
r AS (
  SELECT p.*,
         CASE WHEN u.u_id IS NULL THEN 'unknown_user'
              WHEN p.name IS NULL OR NOT regexp_matches(p.name, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}\x{0B}]') THEN 'empty_name'
              WHEN p.price IS NULL THEN 'bad_amount'
              WHEN p.dop IS NULL THEN 'bad_date'
              WHEN p.cat IS NULL THEN 'bad_category' END AS reason
  FROM p LEFT JOIN users u ON u.u_id = p.uid
),
flags AS (SELECT ex_id, arg_max(COALESCE(deleted, TRUE), seq) AS flag FROM delete_requests GROUP BY ex_id),
ex AS (SELECT DISTINCT ex_id, u_id, dateofpurchase, price, deleted FROM expense),
live AS (
  SELECT u_id, dateofpurchase, price FROM ex LEFT JOIN flags USING (ex_id) WHERE NOT COALESCE(flag, deleted)
  UNION ALL
  SELECT uid, dop, price FROM r WHERE reason IS NULL
)
SELECT u_id, CAST(date_trunc('month', dateofpurchase) AS DATE) AS month_start, COUNT(*) AS expenses,
       CAST(SUM(price) AS DECIMAL(18,2)) AS total
FROM live GROUP BY ALL
