-- Live transfer legs beside their partner rows in the same budget.
WITH live AS (SELECT * FROM ledger_txns WHERE deleted IS NULL OR NOT deleted)
SELECT l.budget_id, l.id, l.date, l.amount, l.account_name, l.transfer_transaction_id,
       p.id IS NOT NULL AS partner_found, p.id AS partner_id, p.date AS partner_date,
       p.amount AS partner_amount, p.account_name AS partner_account_name,
       CASE WHEN p.id IS NOT NULL THEN coalesce(l.amount + p.amount = 0, false) END AS amounts_cancel
FROM live l LEFT JOIN live p ON l.transfer_transaction_id = p.id AND l.budget_id = p.budget_id
WHERE l.transfer_transaction_id IS NOT NULL
