-- Top 200 payees per budget by Q1 2025 outflow of the raw ledger.
WITH p AS (
  SELECT budget_id, payee_name,
         CAST(-sum(CAST(amount AS DECIMAL(38,0))) * 0.001 AS DECIMAL(38,3)) AS total_dollars,
         count(*) AS transaction_count
  FROM ledger_txns
  WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND (deleted IS NULL OR NOT deleted)
    AND payee_name IS NOT NULL AND payee_name <> ''
  GROUP BY budget_id, payee_name),
r AS (SELECT *, row_number() OVER (PARTITION BY budget_id ORDER BY total_dollars DESC NULLS LAST, payee_name) AS rn FROM p)
SELECT budget_id, payee_name, total_dollars, transaction_count FROM r WHERE rn <= 200
