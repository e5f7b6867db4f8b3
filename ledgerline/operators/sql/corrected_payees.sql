-- Payee names after apostrophe normalisation and the first matching correction rule.
WITH n AS (SELECT id, budget_id, replace(replace(payee_name, chr(8216), ''''), chr(8217), '''') AS p
           FROM ledger_txns)
SELECT id, budget_id,
       coalesce((SELECT r.replacement FROM match_rules r
                 WHERE r.rule_kind = 'payee_correction' AND r.replacement IS NOT NULL AND n.p ILIKE r.pattern
                 ORDER BY r.rule_order, r.rule_id LIMIT 1), n.p) AS payee_name
FROM n
