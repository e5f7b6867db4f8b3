-- Records an incremental load applies on 2025-06-30: dated 2025-06-16 or later.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, budget_id, body FROM api_payloads),
t AS (SELECT payload_id, budget_id,
             CASE WHEN json_valid(body) THEN json_extract(body, '$.data.transactions') END AS txs FROM p),
items AS (SELECT payload_id, budget_id, txs, unnest(range(CAST(json_array_length(txs) AS BIGINT))) AS i
          FROM t WHERE txs IS NOT NULL AND json_type(txs) = 'ARRAY'),
obj AS (SELECT payload_id, CAST(i AS INTEGER) AS position,
               json_extract_string(txs, '$[' || i || '].id') AS id, budget_id,
               json_extract_string(txs, '$[' || i || '].date') AS d
        FROM items),
dated AS (SELECT payload_id, position, id, budget_id,
                 CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                      THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS date
          FROM obj)
SELECT * FROM dated WHERE date >= DATE '2025-06-16'
