-- The clean ledger: one row per expense id, values unchanged.
SELECT DISTINCT * FROM expense
