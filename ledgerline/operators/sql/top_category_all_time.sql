-- Category with the largest spend per account.
WITH /*enriched_transactions*/,
g AS (SELECT budget_id, account_id, account_name, category_name,
             CAST(sum(amount_spent) AS DECIMAL(28,2)) AS s
      FROM usage WHERE category_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY budget_id, account_id, account_name
                                   ORDER BY s DESC NULLS LAST, category_name) AS rn FROM g)
SELECT budget_id, account_id, account_name, category_name AS top_category_all_time,
       s AS top_category_all_time_spend FROM r WHERE rn = 1
