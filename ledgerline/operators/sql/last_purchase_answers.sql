-- Reply sentence for every last-purchase question with a payee.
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
                               '^[\s?!.]+|[\s?!.]+$', '', 'g') AS raw_payee FROM q),
a AS (SELECT event_id, budget_id, raw_payee AS payee, CAST(timezone('UTC', event_time) AS DATE) AS asked_on
      FROM p WHERE raw_payee <> ''),
c AS (SELECT a.event_id, l.id, l.date, l.payee_name, l.amount,
             row_number() OVER (PARTITION BY a.event_id ORDER BY l.date DESC, l.id) AS rn
      FROM a JOIN ledger_txns l ON l.budget_id = a.budget_id
        AND (l.deleted IS NULL OR NOT l.deleted)
        AND l.date BETWEEN DATE '1900-01-01' AND a.asked_on
        AND l.payee_name ILIKE '%' || a.payee || '%'),
m AS (SELECT a.event_id, a.budget_id, a.payee, c.id AS match_id, c.date AS match_date,
       c.payee_name AS match_payee_name,
       CAST(CAST(c.amount AS DECIMAL(38,0)) * -0.001 AS DECIMAL(38,3)) AS amount_dollars
FROM a LEFT JOIN c ON a.event_id = c.event_id AND c.rn = 1)
SELECT event_id, budget_id,
       CASE WHEN match_id IS NOT NULL THEN
         'Your last transaction at ' || CASE WHEN match_payee_name IS NULL OR match_payee_name = '' THEN payee ELSE match_payee_name END
         || ' was on ' || strftime(match_date, '%Y-%m-%d') || ' for $' || CAST(CAST(amount_dollars AS DECIMAL(38,2)) AS VARCHAR) || '.'
       ELSE 'I couldn''t find any transactions matching ''' || payee || '''.' END AS answer
FROM m
