-- Net outflow and row count per account in the month of 2025-04-30.
WITH /*enriched_transactions*/
SELECT budget_id, account_id, account_name,
       CAST(sum(amount_spent) AS DECIMAL(28,2)) AS current_month_spend,
       count(*) AS current_month_transaction_count
FROM usage WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
GROUP BY budget_id, account_id, account_name
