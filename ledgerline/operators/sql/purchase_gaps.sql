-- Days since the previous purchase in the same tracked category.
WITH /*enriched_transactions*/,
t AS (SELECT * FROM tx
      WHERE EXISTS (SELECT 1 FROM match_rules r WHERE r.rule_kind = 'frequency' AND tx.category_name ILIKE r.pattern)
        AND date >= DATE '2020-01-01'),
g AS (SELECT *, lag(date) OVER (PARTITION BY budget_id, category_name ORDER BY date, id) AS last_date FROM t)
SELECT id, budget_id, category_name, date, last_date, CAST(date - last_date AS INTEGER) AS days_between FROM g
