-- Weekly spend per budget (weeks start Monday).
WITH /*enriched_transactions*/
SELECT budget_id, first_day_of_week, CAST(sum(amount_spent) AS DECIMAL(28,2)) AS total_spend
FROM spend WHERE date IS NOT NULL GROUP BY ALL
