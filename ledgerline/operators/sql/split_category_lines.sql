-- Settled rows, each split row as its parts if they add up to it.
WITH /*enriched_transactions*/,
r AS (SELECT id, budget_id, date, category_name, amount,
             CASE WHEN json_valid(subtransactions) AND json_type(subtransactions) = 'ARRAY'
                  THEN CAST(subtransactions AS JSON) END AS parts
      FROM staged),
p AS (SELECT id, CAST(i + 1 AS INTEGER) AS line_no,
             json_extract_string(parts, '$[' || i || '].category_name') AS category_name,
             CAST(json_extract_string(parts, '$[' || i || '].amount') AS BIGINT) AS amount
      FROM (SELECT id, parts, unnest(range(CAST(json_array_length(parts) AS BIGINT))) AS i FROM r WHERE parts IS NOT NULL)
      WHERE json_extract_string(parts, '$[' || i || '].deleted') IS DISTINCT FROM 'true'),
s AS (SELECT id, count(*) = count(amount) AND sum(amount) = (SELECT amount FROM r WHERE r.id = p.id) AS adds_up
      FROM p GROUP BY id)
SELECT id, p.line_no, r.budget_id, r.date, p.category_name, p.amount, false AS unbalanced
FROM p JOIN r USING (id) JOIN s USING (id) WHERE coalesce(s.adds_up, false)
UNION ALL
SELECT id, 0, r.budget_id, r.date, r.category_name, r.amount, s.id IS NOT NULL AS unbalanced
FROM r LEFT JOIN s USING (id) WHERE NOT coalesce(s.adds_up, false)
