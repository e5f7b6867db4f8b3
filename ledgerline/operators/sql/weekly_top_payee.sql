-- Top payee by spend per budget and week.
WITH /*enriched_transactions*/,
p AS (SELECT budget_id, first_day_of_week, payee_name,
             CAST(sum(amount_spent) AS DECIMAL(28,2)) AS top_payee_spend
      FROM spend WHERE payee_name IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY budget_id, first_day_of_week
                                   ORDER BY top_payee_spend DESC NULLS LAST, payee_name) AS rn FROM p)
SELECT budget_id, first_day_of_week, payee_name AS top_payee_name, top_payee_spend FROM r WHERE rn = 1
