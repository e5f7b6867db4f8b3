-- Payee with the largest spend per account.
WITH /*enriched_transactions*/,
g AS (SELECT budget_id, account_id, account_name, payee_name,
             CAST(sum(amount_spent) AS DECIMAL(28,2)) AS total_spend
      FROM usage WHERE payee_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY budget_id, account_id, account_name
                                   ORDER BY total_spend DESC NULLS LAST, payee_name) AS rn FROM g)
SELECT budget_id, account_id, account_name, payee_name AS top_payee_name,
       total_spend AS top_payee_spend FROM r WHERE rn = 1
