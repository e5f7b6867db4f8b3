-- Lifetime net outflow, row count, first/last use and idle days per account.
WITH /*enriched_transactions*/
SELECT budget_id, account_id, account_name,
       CAST(sum(amount_spent) AS DECIMAL(28,2)) AS total_lifetime_spend,
       count(*) AS total_lifetime_transaction_count,
       max(date) AS last_used_date, min(date) AS first_used_date,
       CAST(DATE '2025-04-30' - max(date) AS INTEGER) AS days_since_last_use
FROM usage GROUP BY budget_id, account_id, account_name
