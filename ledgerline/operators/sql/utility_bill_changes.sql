-- Utility bills beside the bill 1 and 12 rows earlier for the same payee.
WITH /*enriched_transactions*/,
u AS (SELECT * FROM tx
      WHERE EXISTS (SELECT 1 FROM match_rules r WHERE r.rule_kind = 'utility' AND tx.category_name ILIKE r.pattern)),
l AS (SELECT *,
        lag(amount_spent, 1) OVER (PARTITION BY budget_id, payee_name ORDER BY date NULLS LAST, id) AS previous_month_amount,
        lag(amount_spent, 12) OVER (PARTITION BY budget_id, payee_name ORDER BY date NULLS LAST, id) AS previous_year_amount
      FROM u)
SELECT id, budget_id, date, year, first_day_of_month, amount_spent, payee_name, category_name, account_name,
       previous_month_amount,
       CASE WHEN previous_month_amount <> 0 THEN CAST(amount_spent - previous_month_amount AS DOUBLE)
            / CAST(previous_month_amount AS DOUBLE) END AS mom_change,
       previous_year_amount,
       CASE WHEN previous_year_amount <> 0 THEN CAST(amount_spent - previous_year_amount AS DOUBLE)
            / CAST(previous_year_amount AS DOUBLE) END AS yoy_change
FROM l
