-- Each tracked category's latest purchases with date plus mean gap.
WITH /*enriched_transactions*/,
t AS (SELECT * FROM tx
      WHERE EXISTS (SELECT 1 FROM match_rules r WHERE r.rule_kind = 'frequency' AND tx.category_name ILIKE r.pattern)
        AND date >= DATE '2020-01-01'),
g AS (SELECT *, lag(date) OVER (PARTITION BY budget_id, category_name ORDER BY date, id) AS last_date FROM t),
b AS (SELECT *, CASE WHEN day(date) < day(last_date) THEN 1 ELSE 0 END AS borrow FROM g),
f AS (SELECT id, budget_id, date, last_date, CAST(date - last_date AS INTEGER) AS days_between,
             CASE WHEN last_date IS NOT NULL THEN
               CAST(12 * (year(date) - year(last_date)) + month(date) - month(last_date) - borrow AS DOUBLE)
               + CAST(day(date) - day(last_date) + borrow * day(last_day(last_date)) AS DOUBLE) / 30.4375
             END AS months_between, category_name, amount, amount_spent
      FROM b WHERE date >= DATE '2021-04-30'),
r AS (SELECT *, avg(CAST(days_between AS DOUBLE)) OVER (PARTITION BY budget_id, category_name) AS avg_days_between,
             rank() OVER (PARTITION BY budget_id, category_name ORDER BY date DESC) AS rnk FROM f)
SELECT id, budget_id, date, last_date, days_between, months_between, category_name, amount, amount_spent,
       avg_days_between,
       CAST(date AS TIMESTAMP) + to_microseconds(CAST(round(avg_days_between * 86400000000) AS BIGINT))
         AS next_projected_date,
       CAST(rnk AS INTEGER) AS rnk
FROM r WHERE rnk = 1
