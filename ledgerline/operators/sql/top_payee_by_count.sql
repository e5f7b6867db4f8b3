-- Payee with the most rows per account.
WITH /*enriched_transactions*/,
g AS (SELECT budget_id, account_id, account_name, payee_name, count(*) AS c
      FROM usage WHERE payee_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY budget_id, account_id, account_name
                                   ORDER BY c DESC, payee_name) AS rn FROM g)
SELECT budget_id, account_id, account_name, payee_name AS top_payee_by_count_name,
       c AS top_payee_by_count_transactions FROM r WHERE rn = 1
