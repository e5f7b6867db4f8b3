-- Monthly category spend against the mean of the three previous calendar months.
WITH /*enriched_transactions*/,
m AS (SELECT budget_id, year_month, first_day_of_month, category_name,
             CAST(sum(amount_spent) AS DECIMAL(28,2)) AS total_spend
      FROM spend WHERE date IS NOT NULL GROUP BY ALL),
p AS (SELECT a.budget_id, a.category_name, a.first_day_of_month, sum(b.total_spend) AS prior_sum
      FROM m a JOIN m b ON a.budget_id = b.budget_id AND a.category_name IS NOT DISTINCT FROM b.category_name
        AND b.first_day_of_month >= a.first_day_of_month - INTERVAL 3 MONTH
        AND b.first_day_of_month < a.first_day_of_month
      GROUP BY ALL),
j AS (SELECT m.*, CAST(p.prior_sum / 3 AS DECIMAL(28,2)) AS prior_avg_spend
      FROM m LEFT JOIN p ON m.budget_id = p.budget_id AND m.category_name IS NOT DISTINCT FROM p.category_name
        AND m.first_day_of_month = p.first_day_of_month)
SELECT budget_id, year_month, first_day_of_month, category_name, total_spend, prior_avg_spend,
       CASE WHEN prior_avg_spend <> 0 THEN CAST(total_spend - prior_avg_spend AS DOUBLE) / CAST(prior_avg_spend AS DOUBLE) END AS change_ratio,
       coalesce(CASE WHEN prior_avg_spend <> 0 THEN CAST(total_spend - prior_avg_spend AS DOUBLE) / CAST(prior_avg_spend AS DOUBLE) END > 0.5, false) AS is_jump
FROM j
