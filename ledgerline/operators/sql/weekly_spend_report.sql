-- Weekly report: spend, previous active week, change and top payee.
WITH /*enriched_transactions*/,
w AS (SELECT budget_id, first_day_of_week, CAST(sum(amount_spent) AS DECIMAL(28,2)) AS total_spend
      FROM spend WHERE date IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(total_spend) OVER (PARTITION BY budget_id ORDER BY first_day_of_week)
        AS previous_week_spend FROM w),
p AS (SELECT budget_id, first_day_of_week, payee_name,
             CAST(sum(amount_spent) AS DECIMAL(28,2)) AS top_payee_spend
      FROM spend WHERE payee_name IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY budget_id, first_day_of_week
                                   ORDER BY top_payee_spend DESC NULLS LAST, payee_name) AS rn FROM p)
SELECT l.budget_id, l.first_day_of_week, l.total_spend, l.previous_week_spend,
       CASE WHEN l.total_spend = 0 THEN 0.0
            ELSE CAST(l.total_spend - l.previous_week_spend AS DOUBLE) / CAST(l.total_spend AS DOUBLE) END
         AS pct_change,
       r.payee_name AS top_payee_name, r.top_payee_spend
FROM l LEFT JOIN r ON l.budget_id = r.budget_id AND l.first_day_of_week = r.first_day_of_week
  AND r.rn = 1
