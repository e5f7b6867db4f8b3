-- Spellings that share their letters and digits with a more frequent payee name.
WITH /*enriched_transactions*/,
n AS (SELECT payee_name, count(*) AS n_rows, lower(payee_name) LIKE 'sq *%' AS by_card,
             regexp_replace(regexp_replace(regexp_replace(lower(payee_name), '^sq \*', ''), '[\s\pZ0-9]+$', ''),
                            '[^\pL0-9]', '', 'g') AS core
      FROM tx WHERE payee_name IS NOT NULL AND transaction_type <> 'transfer' GROUP BY ALL),
l AS (SELECT *, first_value(payee_name) OVER (PARTITION BY core ORDER BY by_card, n_rows DESC, payee_name) AS leader
      FROM n WHERE core <> '')
SELECT payee_name, leader AS suggested_name, n_rows FROM l WHERE payee_name <> leader
