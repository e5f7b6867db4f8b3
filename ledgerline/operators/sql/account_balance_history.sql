-- Daily net amount and running balance per account over the settled ledger, in exact thousandths.
WITH d AS (SELECT budget_id, account_id, date, sum(amount) AS thousandths, count(*) AS transaction_count
           FROM ledger_txns
           WHERE date IS NOT NULL AND (deleted IS NULL OR NOT deleted) AND cleared IN ('cleared', 'reconciled')
           GROUP BY ALL)
SELECT budget_id, account_id, date,
       CAST(CAST(thousandths AS DECIMAL(20,0)) * 0.001 AS DECIMAL(23,3)) AS day_amount, transaction_count,
       CAST(CAST(sum(thousandths) OVER (PARTITION BY budget_id, account_id ORDER BY date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,0)) * 0.001
            AS DECIMAL(23,3)) AS balance
FROM d
