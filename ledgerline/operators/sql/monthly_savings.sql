-- Monthly savings for months with income.
WITH /*enriched_transactions*/,
s AS (SELECT budget_id, year_month, CAST(sum(amount_spent) AS DECIMAL(28,2)) AS total_spend
      FROM spend WHERE date IS NOT NULL GROUP BY ALL),
i AS (SELECT budget_id, first_day_of_month, year_month, CAST(sum(amount) AS DECIMAL(28,2)) AS total_income
      FROM income WHERE date IS NOT NULL GROUP BY ALL)
SELECT i.budget_id, i.first_day_of_month, i.year_month, i.total_income, s.total_spend,
       CAST(i.total_income - s.total_spend AS DECIMAL(28,2)) AS total_savings,
       CASE WHEN i.total_income <> 0
            THEN CAST(i.total_income - s.total_spend AS DOUBLE) / CAST(i.total_income AS DOUBLE) END
         AS savings_rate,
       CASE WHEN i.total_income - s.total_spend > 0 THEN 'saved' END AS savings_status
FROM i LEFT JOIN s ON i.budget_id = s.budget_id AND i.year_month = s.year_month
