-- Q1 2025 outflow per budget and category of the raw ledger.
SELECT budget_id, category_name,
       CAST(-sum(CAST(amount AS DECIMAL(38,0))) * 0.001 AS DECIMAL(38,3)) AS total_dollars,
       count(*) AS transaction_count
FROM ledger_txns
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND (deleted IS NULL OR NOT deleted)
GROUP BY budget_id, category_name
