-- Shared fragment: the staged and enriched ledger (CTEs staged, tx) for DuckDB.
correction_rules AS (
  SELECT pattern, replacement, rule_order, rule_id
  FROM match_rules WHERE rule_kind = 'payee_correction' AND replacement IS NOT NULL
),
settled AS (
  SELECT * REPLACE (replace(replace(payee_name, chr(8216), ''''), chr(8217), '''') AS payee_name)
  FROM ledger_txns
  WHERE (deleted IS NULL OR NOT deleted) AND cleared IN ('cleared', 'reconciled')
),
staged AS (
  SELECT s.* REPLACE (
    coalesce((SELECT r.replacement FROM correction_rules r
              WHERE s.payee_name ILIKE r.pattern
              ORDER BY r.rule_order, r.rule_id LIMIT 1), s.payee_name) AS payee_name)
  FROM settled s
),
tx AS (
  SELECT
    id, budget_id, date,
    CAST(date_trunc('month', date) AS DATE) AS first_day_of_month,
    CAST(date_trunc('week', date) AS DATE) AS first_day_of_week,
    strftime(date, '%Y-%m') AS year_month,
    CAST(year(date) AS INTEGER) AS year,
    CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day,
    rpad(dayname(date), 9, ' ') AS day_of_week,
    CAST(amount * 0.001 AS DECIMAL(18,2)) AS amount,
    CAST(-CAST(amount * 0.001 AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS amount_spent,
    approved, cleared, debt_transaction_type, deleted, flag_color, flag_name, import_id,
    import_payee_name, import_payee_name_original, matched_transaction_id, memo, payee_id,
    payee_name, category_id, category_name, account_id, account_name, subtransactions,
    transfer_account_id, transfer_transaction_id,
    CASE WHEN lower(payee_name) LIKE 'transfer%' THEN 'transfer'
         WHEN lower(payee_name) LIKE '%interest%' OR lower(payee_name) LIKE '%sav increase int paid%'
           THEN 'interest'
         ELSE 'non-transfer' END AS transaction_type,
    CASE WHEN EXISTS (SELECT 1 FROM match_rules r WHERE r.rule_kind = 'recurring_fee'
                      AND category_name ILIKE r.pattern) THEN 'recurring fees' ELSE 'other' END
      AS fee_category,
    CASE WHEN EXISTS (SELECT 1 FROM match_rules r WHERE r.rule_kind = 'subscription'
                      AND category_name ILIKE r.pattern) THEN 'subscription' ELSE 'other' END
      AS subscription_category,
    CASE WHEN contains(category_name, chr(128179)) THEN 'credit card fee' ELSE 'other' END
      AS credit_card_fee_category,
    timezone('America/Chicago', load_timestamp) AS load_timestamp_ct
  FROM staged
),
spend AS (
  SELECT * FROM tx
  WHERE NOT (lower(category_name) LIKE '%ready to assign%')
    AND payee_name <> 'Starting Balance' AND transaction_type = 'non-transfer'
),
income AS (
  SELECT * FROM tx
  WHERE lower(category_name) LIKE '%ready to assign%'
    AND payee_name <> 'Starting Balance' AND transaction_type <> 'transfer'
),
usage AS (
  SELECT * FROM tx WHERE deleted = false AND transaction_type <> 'transfer'
)
