-- Transactions model.
WITH /*enriched_transactions*/
SELECT * FROM tx
