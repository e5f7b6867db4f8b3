-- Spend of the week 2025-04-21..27: total, per category and top payees per budget.
WITH live AS (SELECT * FROM ledger_txns
              WHERE date BETWEEN DATE '2025-04-21' AND DATE '2025-04-27' AND (deleted IS NULL OR NOT deleted)),
p AS (SELECT budget_id, payee_name,
             CAST(-sum(CAST(amount AS DECIMAL(38,0))) * 0.001 AS DECIMAL(38,3)) AS total_dollars,
             count(*) AS transaction_count
      FROM live WHERE payee_name IS NOT NULL AND payee_name <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY budget_id ORDER BY total_dollars DESC NULLS LAST, payee_name) AS rn FROM p)
SELECT b.budget_id, 'total' AS section, CAST(NULL AS VARCHAR) AS name,
       CAST(-sum(CAST(l.amount AS DECIMAL(38,0))) * 0.001 AS DECIMAL(38,3)) AS total_dollars,
       count(l.id) AS transaction_count
FROM (SELECT DISTINCT budget_id FROM ledger_txns) b LEFT JOIN live l ON b.budget_id = l.budget_id
GROUP BY b.budget_id
UNION ALL
SELECT budget_id, 'category', category_name,
       CAST(-sum(CAST(amount AS DECIMAL(38,0))) * 0.001 AS DECIMAL(38,3)), count(*)
FROM live GROUP BY budget_id, category_name
UNION ALL
SELECT budget_id, 'payee', payee_name, total_dollars, transaction_count FROM r WHERE rn <= 200
