-- Spend and row count per budget, month and category.
WITH /*enriched_transactions*/
SELECT budget_id, year_month, first_day_of_month, category_name,
       CAST(sum(amount_spent) AS DECIMAL(28,2)) AS total_spend, count(*) AS transaction_count
FROM spend WHERE date IS NOT NULL GROUP BY ALL
