-- Payee names with curly single quotes replaced by an apostrophe.
SELECT id, budget_id, replace(replace(payee_name, chr(8216), ''''), chr(8217), '''') AS payee_name
FROM ledger_txns
