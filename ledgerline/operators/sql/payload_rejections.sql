-- Landed payloads and transaction objects a load rejects, with the reason.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, budget_id, fetched_at, body FROM api_payloads),
t AS (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data.transactions') END AS txs FROM p),
bad AS (SELECT payload_id, budget_id, fetched_at, CAST(NULL AS INTEGER) AS position,
               'invalid_body' AS reason
        FROM t WHERE txs IS NULL OR json_type(txs) <> 'ARRAY'),
items AS (SELECT payload_id, budget_id, fetched_at, txs, unnest(range(CAST(json_array_length(txs) AS BIGINT))) AS i
          FROM t WHERE txs IS NOT NULL AND json_type(txs) = 'ARRAY'),
obj AS (SELECT payload_id, budget_id, fetched_at, CAST(i AS INTEGER) AS position,
               json_extract_string(txs, '$[' || i || '].id') AS id,
               json_extract_string(txs, '$[' || i || '].date') AS d
        FROM items)
SELECT * FROM bad
UNION ALL
SELECT payload_id, budget_id, fetched_at, position,
       CASE WHEN id IS NULL THEN 'null_id' ELSE 'bad_date' END AS reason
FROM obj
WHERE id IS NULL OR d IS NULL OR NOT regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
   OR try_strptime(d, '%Y-%m-%d') IS NULL
