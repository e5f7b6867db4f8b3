-- User questions from the chat event log, keyed by conversation.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM chat_events),
k AS (
  SELECT event_id, budget_id, type,
         CASE WHEN type = 'message' THEN channel
              WHEN type = 'app_mention' THEN channel || ':' || coalesce(thread_ts, ts)
              WHEN type = 'slash' THEN CASE WHEN user_id IS NOT NULL AND user_id <> '' THEN 'slash:' || user_id END
         END AS conv_key,
         user_id,
         regexp_replace(CASE WHEN type = 'app_mention' THEN regexp_replace(text, '<@[A-Z0-9]+>', '', 'g') ELSE text END,
                        '^\s+|\s+$', '', 'g') AS text,
         event_time
  FROM e
  WHERE bot_id IS NULL AND ((type = 'message' AND channel_type = 'im') OR type IN ('app_mention', 'slash')))
SELECT * FROM k WHERE text IS NOT NULL AND text <> ''
