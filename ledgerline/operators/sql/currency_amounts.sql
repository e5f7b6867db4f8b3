-- Amounts in currency units rounded to cents, and the negated spend amount.
SELECT id, budget_id, CAST(amount * 0.001 AS DECIMAL(18,2)) AS amount,
       CAST(-CAST(amount * 0.001 AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS amount_spent
FROM ledger_txns
