-- Latest attempt of each outbox row that never arrived intact.
WITH attempts AS (
    SELECT *,
           EXISTS (SELECT 1 FROM queue_messages q WHERE q.message_id = s.message_id AND q.body = s.payload) AS arrived,
           EXISTS (SELECT 1 FROM queue_messages q WHERE q.message_id = s.message_id) AS seen,
           row_number() OVER (PARTITION BY outbox_id ORDER BY sent_at DESC, send_id DESC) AS newest,
           count(*) OVER (PARTITION BY outbox_id) AS attempts
    FROM outbox_sends s
),
missing AS (SELECT outbox_id, bool_or(seen) AS damaged FROM attempts GROUP BY 1 HAVING NOT bool_or(arrived))
SELECT outbox_id, run_id, queue_name, payload, attempts, CASE WHEN damaged THEN 'damaged' ELSE 'lost' END AS reason
FROM attempts JOIN missing USING (outbox_id) WHERE newest = 1
