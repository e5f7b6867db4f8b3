-- The 20 latest Q1 2025 raw rows per budget.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY budget_id ORDER BY date DESC, id) AS rn FROM ledger_txns
  WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND (deleted IS NULL OR NOT deleted))
SELECT budget_id, id, date, payee_name, category_name,
       CAST(CAST(amount AS DECIMAL(38,0)) * -0.001 AS DECIMAL(38,3)) AS amount_dollars, memo
FROM r WHERE rn <= 20
