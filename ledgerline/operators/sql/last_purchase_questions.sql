-- Questions asking for the last purchase at a payee, with the payee text.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM chat_events),
k AS (
  SELECT event_id, budget_id,
         regexp_replace(CASE WHEN type = 'app_mention' THEN regexp_replace(text, '<@[A-Z0-9]+>', '', 'g') ELSE text END,
                        '^\s+|\s+$', '', 'g') AS text,
         event_time
  FROM e
  WHERE bot_id IS NULL AND ((type = 'message' AND channel_type = 'im') OR type IN ('app_mention', 'slash'))),
q AS (SELECT * FROM k WHERE text IS NOT NULL AND text <> ''
        AND (lower(text) LIKE '%last transaction%' OR lower(text) LIKE '%last purchase%'
             OR (lower(text) LIKE '%last time%' AND (lower(text) LIKE '%transaction%' OR lower(text) LIKE '%purchase%')))),
p AS (SELECT *, regexp_replace(regexp_extract(text, '(?i)\b(?:at|from)\s+([^?.!\r\n]*)', 1),
                               '^[\s?!.]+|[\s?!.]+$', '', 'g') AS raw_payee FROM q)
SELECT event_id, budget_id, text, CASE WHEN raw_payee <> '' THEN raw_payee END AS payee, event_time FROM p
