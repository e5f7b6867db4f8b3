-- Transaction objects without an id in valid landed payloads.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, body FROM api_payloads),
t AS (SELECT payload_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.data.transactions') END AS txs FROM p),
items AS (SELECT payload_id, txs, unnest(range(CAST(json_array_length(txs) AS BIGINT))) AS i
          FROM t WHERE txs IS NOT NULL AND json_type(txs) = 'ARRAY')
SELECT payload_id, CAST(i AS INTEGER) AS position FROM items
WHERE json_extract_string(txs, '$[' || i || '].id') IS NULL
