-- The twelve declared key checks on the models: not_null and unique.
WITH /*enriched_transactions*/,
ms AS (SELECT budget_id, year_month, CAST(sum(amount_spent) AS DECIMAL(28,2)) AS total_spend FROM spend WHERE date IS NOT NULL GROUP BY ALL),
mi AS (SELECT budget_id, year_month, CAST(sum(amount) AS DECIMAL(28,2)) AS total_income FROM income WHERE date IS NOT NULL GROUP BY ALL),
sv AS (SELECT mi.budget_id, mi.year_month FROM mi LEFT JOIN ms ON mi.budget_id = ms.budget_id AND mi.year_month = ms.year_month),
ids AS (SELECT 'transactions' AS model, id FROM tx UNION ALL SELECT 'spend', id FROM spend
        UNION ALL SELECT 'income', id FROM income),
months AS (SELECT 'rpt_spend' AS model, budget_id, year_month FROM ms UNION ALL
           SELECT 'rpt_income', budget_id, year_month FROM mi UNION ALL
           SELECT 'rpt_savings', budget_id, year_month FROM sv),
models AS (SELECT * FROM (VALUES ('transactions', 'id'), ('spend', 'id'), ('income', 'id'),
                                 ('rpt_spend', 'year_month'), ('rpt_income', 'year_month'),
                                 ('rpt_savings', 'year_month')) AS t(model, column_name)),
id_counts AS (SELECT model, id, count(*) AS n FROM ids GROUP BY ALL),
month_counts AS (SELECT model, budget_id, year_month, count(*) AS n FROM months GROUP BY ALL),
fails AS (
  SELECT model, 'not_null' AS "check", coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS failures FROM id_counts GROUP BY model
  UNION ALL SELECT model, 'unique', count(*) FILTER (WHERE id IS NOT NULL AND n > 1) FROM id_counts GROUP BY model
  UNION ALL SELECT model, 'not_null', coalesce(sum(n) FILTER (WHERE year_month IS NULL), 0) FROM month_counts GROUP BY model
  UNION ALL SELECT model, 'unique', count(*) FILTER (WHERE year_month IS NOT NULL AND n > 1) FROM month_counts GROUP BY model)
SELECT m.model, m.column_name, c."check", CAST(coalesce(f.failures, 0) AS BIGINT) AS failures
FROM models m CROSS JOIN (VALUES ('not_null'), ('unique')) AS c("check")
LEFT JOIN fails f ON f.model = m.model AND f."check" = c."check"
