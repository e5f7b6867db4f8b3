-- Income model rows.
WITH /*enriched_transactions*/
SELECT id, budget_id, date, first_day_of_month, year_month, payee_name, import_payee_name, amount,
       amount_spent, cleared, memo, category_name, account_name, transaction_type, load_timestamp_ct
FROM income
