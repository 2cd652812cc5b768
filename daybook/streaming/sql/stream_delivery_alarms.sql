-- Sends without a receipt of their message within 300 seconds, once that time has passed.
WITH a AS (SELECT send_id, outbox_id, run_id, queue_name, message_id, sent_at, sent_at + INTERVAL 300 SECONDS AS deadline FROM outbox_sends)
SELECT a.* FROM a
WHERE deadline < (SELECT max(received_at) FROM queue_messages)
  AND NOT EXISTS (SELECT 1 FROM queue_messages q WHERE q.message_id = a.message_id AND q.received_at BETWEEN a.sent_at AND a.deadline)
