-- The expense table as stored, repeats included.
SELECT * FROM expense
