-- Each account's latest row.
WITH /*enriched_transactions*/,
r AS (SELECT *, row_number() OVER (PARTITION BY budget_id, account_id, account_name
                                   ORDER BY date DESC NULLS LAST, id) AS rn FROM usage)
SELECT budget_id, account_id, account_name, payee_name AS last_transaction_payee_name,
       amount_spent AS last_transaction_amount, date AS last_transaction_date FROM r WHERE rn = 1
