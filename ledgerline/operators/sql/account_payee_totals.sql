-- Spend and row count per account and payee.
WITH /*enriched_transactions*/
SELECT budget_id, account_id, account_name, payee_name,
       CAST(sum(amount_spent) AS DECIMAL(28,2)) AS total_spend, count(*) AS transaction_count
FROM usage WHERE payee_name IS NOT NULL
GROUP BY budget_id, account_id, account_name, payee_name
