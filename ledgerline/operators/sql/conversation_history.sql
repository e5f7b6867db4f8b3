-- Per conversation: last 20 messages in turn order, message count and last send time.
WITH m AS (SELECT DISTINCT ON (conv_key, turn) * FROM chat_messages),
r AS (SELECT *, row_number() OVER (PARTITION BY conv_key ORDER BY turn DESC) AS rn FROM m)
SELECT conv_key, max(budget_id) AS budget_id,
       list({'role': role, 'content': content} ORDER BY turn) FILTER (WHERE rn <= 20) AS messages,
       count(*) AS n_messages, max(sent_at) AS last_sent_at
FROM r GROUP BY conv_key
