-- Rows of categories whose purchase cadence is tracked, from 2020 on.
WITH /*enriched_transactions*/
SELECT id, budget_id, category_name, date, amount, amount_spent FROM tx
WHERE EXISTS (SELECT 1 FROM match_rules r WHERE r.rule_kind = 'frequency' AND tx.category_name ILIKE r.pattern)
  AND date >= DATE '2020-01-01'
