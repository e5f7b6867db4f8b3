-- Accounts that carry more than one name.
SELECT budget_id, account_id,
       list_sort(list_distinct(list(account_name) FILTER (WHERE account_name IS NOT NULL))) AS account_names,
       count(*) AS n_rows
FROM ledger_txns WHERE account_id IS NOT NULL
GROUP BY budget_id, account_id
HAVING count(DISTINCT account_name) >= 2
