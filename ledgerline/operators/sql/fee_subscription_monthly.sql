-- Monthly spend on recurring fees, subscriptions and card fees.
WITH /*enriched_transactions*/
SELECT budget_id, year_month,
  CAST(coalesce(sum(CASE WHEN fee_category = 'recurring fees' THEN amount_spent END), 0) AS DECIMAL(28,2))
    AS recurring_fee_spend,
  CAST(coalesce(sum(CASE WHEN subscription_category = 'subscription' THEN amount_spent END), 0) AS DECIMAL(28,2))
    AS subscription_spend,
  CAST(coalesce(sum(CASE WHEN credit_card_fee_category = 'credit card fee' THEN amount_spent END), 0) AS DECIMAL(28,2))
    AS credit_card_fee_spend
FROM spend WHERE date IS NOT NULL GROUP BY ALL
