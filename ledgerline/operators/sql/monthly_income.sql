-- Monthly income per budget.
WITH /*enriched_transactions*/
SELECT budget_id, first_day_of_month, year_month, CAST(sum(amount) AS DECIMAL(28,2)) AS total_income
FROM income WHERE date IS NOT NULL GROUP BY budget_id, first_day_of_month, year_month
