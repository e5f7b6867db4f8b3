-- Corrected payee names with two or more raw spellings.
WITH n AS (SELECT budget_id, payee_name AS raw_name,
                  replace(replace(payee_name, chr(8216), ''''), chr(8217), '''') AS p
           FROM ledger_txns WHERE payee_name IS NOT NULL),
c AS (SELECT budget_id, raw_name,
             coalesce((SELECT r.replacement FROM match_rules r
                       WHERE r.rule_kind = 'payee_correction' AND r.replacement IS NOT NULL AND n.p ILIKE r.pattern
                       ORDER BY r.rule_order, r.rule_id LIMIT 1), n.p) AS payee_name
      FROM n)
SELECT budget_id, payee_name, list_sort(list_distinct(list(raw_name))) AS raw_names, count(*) AS n_rows
FROM c GROUP BY budget_id, payee_name HAVING count(DISTINCT raw_name) >= 2
