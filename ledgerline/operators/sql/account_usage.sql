-- The account usage model.
WITH /*enriched_transactions*/,
life AS (SELECT budget_id, account_id, account_name,
                CAST(sum(amount_spent) AS DECIMAL(28,2)) AS total_lifetime_spend,
                count(*) AS total_lifetime_transaction_count,
                max(date) AS last_used_date, min(date) AS first_used_date,
                CAST(DATE '2025-04-30' - max(date) AS INTEGER) AS days_since_last_use
         FROM usage GROUP BY ALL),
pay AS (SELECT budget_id, account_id, account_name, payee_name,
               CAST(sum(amount_spent) AS DECIMAL(28,2)) AS s, count(*) AS c
        FROM usage WHERE payee_name IS NOT NULL GROUP BY ALL),
ps AS (SELECT *, row_number() OVER (PARTITION BY budget_id, account_id, account_name
                                    ORDER BY s DESC NULLS LAST, payee_name) AS rn FROM pay),
pc AS (SELECT *, row_number() OVER (PARTITION BY budget_id, account_id, account_name
                                    ORDER BY c DESC, payee_name) AS rn FROM pay),
lt AS (SELECT *, row_number() OVER (PARTITION BY budget_id, account_id, account_name
                                    ORDER BY date DESC NULLS LAST, id) AS rn FROM usage),
cm AS (SELECT budget_id, account_id, account_name,
              CAST(sum(amount_spent) AS DECIMAL(28,2)) AS s, count(*) AS c
       FROM usage WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30' GROUP BY ALL),
cat AS (SELECT budget_id, account_id, account_name, category_name,
               CAST(sum(amount_spent) AS DECIMAL(28,2)) AS s
        FROM usage WHERE category_name IS NOT NULL GROUP BY ALL),
ca AS (SELECT *, row_number() OVER (PARTITION BY budget_id, account_id, account_name
                                    ORDER BY s DESC NULLS LAST, category_name) AS rn FROM cat),
catm AS (SELECT budget_id, account_id, account_name, category_name,
                CAST(sum(amount_spent) AS DECIMAL(28,2)) AS s
         FROM usage WHERE category_name IS NOT NULL
           AND date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30' GROUP BY ALL),
cc AS (SELECT *, row_number() OVER (PARTITION BY budget_id, account_id, account_name
                                    ORDER BY s DESC NULLS LAST, category_name) AS rn FROM catm)
SELECT l.budget_id, l.account_id, l.account_name, l.total_lifetime_spend,
       l.total_lifetime_transaction_count, l.last_used_date, l.first_used_date,
       l.days_since_last_use,
       ps.payee_name AS top_payee_name, ps.s AS top_payee_spend,
       pc.payee_name AS top_payee_by_count_name, pc.c AS top_payee_by_count_transactions,
       lt.payee_name AS last_transaction_payee_name, lt.amount_spent AS last_transaction_amount,
       lt.date AS last_transaction_date,
       CAST(coalesce(cm.s, 0) AS DECIMAL(28,2)) AS current_month_spend,
       coalesce(cm.c, 0) AS current_month_transaction_count,
       ca.category_name AS top_category_all_time, ca.s AS top_category_all_time_spend,
       cc.category_name AS top_category_current_month, cc.s AS top_category_current_month_spend
FROM life l
LEFT JOIN ps ON ps.rn = 1 AND l.budget_id = ps.budget_id AND l.account_id = ps.account_id AND l.account_name = ps.account_name
LEFT JOIN pc ON pc.rn = 1 AND l.budget_id = pc.budget_id AND l.account_id = pc.account_id AND l.account_name = pc.account_name
LEFT JOIN lt ON lt.rn = 1 AND l.budget_id = lt.budget_id AND l.account_id = lt.account_id AND l.account_name = lt.account_name
LEFT JOIN cm ON l.budget_id = cm.budget_id AND l.account_id = cm.account_id AND l.account_name = cm.account_name
LEFT JOIN ca ON ca.rn = 1 AND l.budget_id = ca.budget_id AND l.account_id = ca.account_id AND l.account_name = ca.account_name
LEFT JOIN cc ON cc.rn = 1 AND l.budget_id = cc.budget_id AND l.account_id = cc.account_id AND l.account_name = cc.account_name
