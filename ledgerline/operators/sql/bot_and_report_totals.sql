-- Rows and money per budget, month and the reason why the spend report leaves them out.
WITH /*enriched_transactions*/,
counted AS (
  SELECT budget_id, date, amount, 'unsettled' AS reason FROM ledger_txns
  WHERE (deleted IS NULL OR NOT deleted) AND (cleared IS NULL OR cleared NOT IN ('cleared', 'reconciled'))
  UNION ALL
  SELECT budget_id, date, amount,
         CASE WHEN lower(payee_name) LIKE 'transfer%' THEN 'transfer'
              WHEN payee_name = 'Starting Balance' THEN 'starting balance'
              WHEN payee_name IS NULL THEN 'no payee'
              WHEN category_name IS NULL THEN 'no category'
              WHEN lower(category_name) LIKE '%ready to assign%' THEN 'income'
              WHEN lower(payee_name) LIKE '%interest%' OR lower(payee_name) LIKE '%sav increase int paid%'
                THEN 'interest'
              ELSE 'spend' END
  FROM staged
)
SELECT budget_id, strftime(date, '%Y-%m') AS year_month, reason, count(*) AS transaction_count,
       CAST(-sum(CAST(coalesce(amount, 0) AS DECIMAL(38,0))) * 0.001 AS DECIMAL(38,3)) AS bot_dollars,
       CAST(sum(CASE WHEN reason = 'spend' THEN -CAST(coalesce(amount, 0) * 0.001 AS DECIMAL(18,2)) ELSE 0 END)
            AS DECIMAL(28,2)) AS report_dollars
FROM counted WHERE date IS NOT NULL GROUP BY budget_id, strftime(date, '%Y-%m'), reason
