-- Distinct expenses (deleted included).
SELECT DISTINCT ex_id, u_id, dateofpurchase FROM expense
