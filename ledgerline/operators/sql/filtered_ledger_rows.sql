-- Raw rows of Q1 2025, not deleted, whose payee contains 'mart' (any case).
SELECT id, budget_id, date, payee_name, category_name, amount FROM ledger_txns
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND (deleted IS NULL OR NOT deleted)
  AND lower(payee_name) LIKE '%mart%'
