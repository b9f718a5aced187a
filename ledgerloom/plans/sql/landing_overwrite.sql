-- The delivery as it is, with its size.
SELECT *, count(*) OVER () AS rows_loaded FROM incoming_transactions
