-- Uncategorised rows with the category that most other rows of their payee carry.
WITH /*enriched_transactions*/,
r AS (SELECT * FROM tx WHERE transaction_type <> 'transfer'),
v AS (SELECT budget_id, payee_name, category_name, count(*) AS n FROM r
      WHERE category_name <> ''
        AND NOT coalesce(CASE WHEN json_valid(subtransactions) THEN json_array_length(subtransactions) END > 0, false)
      GROUP BY ALL),
e AS (SELECT budget_id, payee_name, first(category_name ORDER BY n DESC, category_name) AS suggested_category,
             max(n) AS n_votes, CAST(sum(n) AS BIGINT) AS n_voters FROM v GROUP BY ALL)
SELECT r.id, r.budget_id, r.payee_name, suggested_category, coalesce(n_votes, 0) AS n_votes,
       coalesce(n_voters, 0) AS n_voters
FROM r LEFT JOIN e ON r.budget_id = e.budget_id AND r.payee_name = e.payee_name
WHERE r.category_name IS NULL AND r.payee_name <> ''
