-- The ledger after soft-delete/restore requests: the largest seq per id wins, NULL means delete.
WITH ex AS (SELECT DISTINCT * FROM expense),
latest AS (SELECT ex_id, arg_max(COALESCE(deleted, true), seq) AS flag FROM delete_requests GROUP BY ex_id)
SELECT ex.ex_id, ex.ex_name, ex.cat_id, ex.u_id, ex.addeddatetime, ex.lastmodificationdate,
       ex.dateofpurchase, ex.description, ex.price, COALESCE(l.flag, ex.deleted) AS deleted
FROM ex LEFT JOIN latest l ON l.ex_id = ex.ex_id
