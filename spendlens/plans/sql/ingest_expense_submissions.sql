-- New expense rows for accepted submissions: ids continue after the ledger's
-- largest id in seq order; audit times are as_of; not deleted.
WITH v AS (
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
  )
  SELECT seq, reason IS NULL AS accepted, reason,
         CASE WHEN reason IS NULL THEN uid END AS u_id,
         CASE WHEN reason IS NULL THEN name END AS ex_name,
         CASE WHEN reason IS NULL THEN price END AS price,
         CASE WHEN reason IS NULL THEN dop END AS dateofpurchase,
         CASE WHEN reason IS NULL THEN cat END AS cat_id,
         CASE WHEN reason IS NULL THEN descr END AS description
  FROM r
)
SELECT (SELECT MAX(ex_id) FROM expense) + row_number() OVER (ORDER BY seq) AS ex_id,
       ex_name, cat_id, u_id, TIMESTAMP '${as_of}' AS addeddatetime,
       TIMESTAMP '${as_of}' AS lastmodificationdate, dateofpurchase, description, price,
       false AS deleted
FROM v WHERE accepted
