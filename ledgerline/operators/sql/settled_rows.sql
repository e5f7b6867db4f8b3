-- Ledger rows not deleted and cleared or reconciled.
SELECT * FROM ledger_txns
WHERE (deleted IS NULL OR NOT deleted) AND cleared IN ('cleared', 'reconciled')
