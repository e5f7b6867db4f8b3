-- Q1 2025 outflow and row count per budget of the raw ledger.
SELECT budget_id,
       CAST(-sum(CAST(amount AS DECIMAL(38,0))) FILTER (WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
            AND (deleted IS NULL OR NOT deleted)) * 0.001 AS DECIMAL(38,3)) AS total_dollars,
       count(*) FILTER (WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
            AND (deleted IS NULL OR NOT deleted)) AS transaction_count
FROM ledger_txns GROUP BY budget_id
