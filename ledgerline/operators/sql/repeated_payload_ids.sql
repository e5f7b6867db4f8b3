-- Payload ids landed on more than one row.
SELECT payload_id, count(*) AS n FROM api_payloads WHERE payload_id IS NOT NULL
GROUP BY payload_id HAVING count(*) > 1
