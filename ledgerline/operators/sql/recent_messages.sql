-- The last 20 messages of every conversation.
WITH m AS (SELECT DISTINCT ON (conv_key, turn) * FROM chat_messages),
r AS (SELECT *, row_number() OVER (PARTITION BY conv_key ORDER BY turn DESC) AS rn FROM m)
SELECT conv_key, turn, role, content, budget_id, sent_at FROM r WHERE rn <= 20
