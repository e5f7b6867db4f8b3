-- Each week's spend beside the previous active week.
WITH /*enriched_transactions*/,
w AS (SELECT budget_id, first_day_of_week, CAST(sum(amount_spent) AS DECIMAL(28,2)) AS total_spend
      FROM spend WHERE date IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(total_spend) OVER (PARTITION BY budget_id ORDER BY first_day_of_week)
        AS previous_week_spend FROM w)
SELECT budget_id, first_day_of_week, total_spend, previous_week_spend,
       CASE WHEN total_spend = 0 THEN 0.0
            ELSE CAST(total_spend - previous_week_spend AS DOUBLE) / CAST(total_spend AS DOUBLE) END
         AS pct_change
FROM l
