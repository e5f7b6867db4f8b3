-- Mean days between purchases per tracked category since 2021-04-30.
WITH /*enriched_transactions*/,
t AS (SELECT * FROM tx
      WHERE EXISTS (SELECT 1 FROM match_rules r WHERE r.rule_kind = 'frequency' AND tx.category_name ILIKE r.pattern)
        AND date >= DATE '2020-01-01'),
g AS (SELECT *, lag(date) OVER (PARTITION BY budget_id, category_name ORDER BY date, id) AS last_date FROM t)
SELECT budget_id, category_name, avg(CAST(date - last_date AS DOUBLE)) AS avg_days_between
FROM g WHERE date >= DATE '2021-04-30' GROUP BY budget_id, category_name
