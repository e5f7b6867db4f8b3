-- transfer / interest / non-transfer from the stored payee name.
SELECT id, budget_id, payee_name,
       CASE WHEN lower(payee_name) LIKE 'transfer%' THEN 'transfer'
            WHEN lower(payee_name) LIKE '%interest%' OR lower(payee_name) LIKE '%sav increase int paid%' THEN 'interest'
            ELSE 'non-transfer' END AS transaction_type
FROM ledger_txns
