-- Staging model: settled rows with normalised, corrected payees.
WITH /*enriched_transactions*/
SELECT id, budget_id, date, amount, approved, cleared, debt_transaction_type, deleted, flag_color,
       flag_name, import_id, import_payee_name, import_payee_name_original, matched_transaction_id,
       memo, payee_id, payee_name, category_id, category_name, account_id, account_name,
       subtransactions, transfer_account_id, transfer_transaction_id, load_timestamp
FROM staged
