-- Distinct expenses that are not soft-deleted.
SELECT DISTINCT ex_id, u_id, deleted FROM expense WHERE NOT deleted
