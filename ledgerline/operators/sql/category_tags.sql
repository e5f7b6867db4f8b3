-- Recurring-fee, subscription and card-fee tags of each category.
SELECT id, budget_id, category_name,
  CASE WHEN EXISTS (SELECT 1 FROM match_rules r WHERE r.rule_kind = 'recurring_fee' AND category_name ILIKE r.pattern)
       THEN 'recurring fees' ELSE 'other' END AS fee_category,
  CASE WHEN EXISTS (SELECT 1 FROM match_rules r WHERE r.rule_kind = 'subscription' AND category_name ILIKE r.pattern)
       THEN 'subscription' ELSE 'other' END AS subscription_category,
  CASE WHEN contains(category_name, chr(128179)) THEN 'credit card fee' ELSE 'other' END AS credit_card_fee_category
FROM ledger_txns
