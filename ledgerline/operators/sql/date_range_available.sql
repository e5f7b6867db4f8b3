-- Earliest and latest date per budget, deleted rows included.
SELECT budget_id, min(date) AS min_date, max(date) AS max_date FROM ledger_txns GROUP BY budget_id
