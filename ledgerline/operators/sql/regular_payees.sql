-- Payees charged monthly or yearly up to 2025-04-30, with the next expected charge.
WITH /*enriched_transactions*/,
c AS (SELECT budget_id, payee_name, date, sum(amount_spent) AS charged FROM spend
      WHERE amount_spent > 0 AND payee_name <> '' AND date <= DATE '2025-04-30' GROUP BY ALL),
g AS (SELECT *, date - lag(date) OVER (PARTITION BY budget_id, payee_name ORDER BY date) AS gap FROM c),
s AS (SELECT budget_id, payee_name, count(*) AS n_charges, max(date) AS last_charge_date,
             CAST(arg_max(charged, date) AS DECIMAL(28,2)) AS last_amount,
             CASE WHEN avg(CAST(gap BETWEEN 25 AND 35 AS INTEGER)) > 0.5 THEN 'monthly'
                  WHEN avg(CAST(gap BETWEEN 350 AND 380 AS INTEGER)) > 0.5 THEN 'yearly' END AS cadence
      FROM g GROUP BY ALL)
SELECT budget_id, payee_name, cadence, n_charges, last_charge_date, last_amount,
       CAST(last_charge_date + CASE cadence WHEN 'monthly' THEN INTERVAL 1 MONTH ELSE INTERVAL 1 YEAR END AS DATE)
         AS expected_next_date
FROM s WHERE n_charges >= 3 AND cadence IS NOT NULL
