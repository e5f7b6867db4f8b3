-- The whole ledger with corrected payee names.
WITH n AS (SELECT * REPLACE (replace(replace(payee_name, chr(8216), ''''), chr(8217), '''') AS payee_name)
           FROM ledger_txns)
SELECT n.* REPLACE (
  coalesce((SELECT r.replacement FROM match_rules r
            WHERE r.rule_kind = 'payee_correction' AND r.replacement IS NOT NULL AND n.payee_name ILIKE r.pattern
            ORDER BY r.rule_order, r.rule_id LIMIT 1), n.payee_name) AS payee_name)
FROM n
