-- Received messages whose body does not decode, with the reason.
WITH dq AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM queue_messages
), dq2 AS (
    SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_type(j -> 'MessageBody') = 'VARCHAR' AND json_valid(j ->> 'MessageBody')
                   THEN CAST(j ->> 'MessageBody' AS JSON) END AS inner_j
    FROM dq
), dec AS (
    SELECT *,
        CASE WHEN json_type(inner_j) = 'OBJECT' AND (inner_j ->> 'type') IN ('customer_message', 'error_message') THEN inner_j
             WHEN json_type(j) = 'OBJECT' AND (j ->> 'type') IN ('customer_message', 'error_message') THEN j END AS rec
    FROM dq2
), records AS (
    SELECT message_id, received_at, receive_count, sent_at, rec ->> 'type' AS type,
           rec ->> 'customer_reference' AS customer_reference, rec ->> 'order_reference' AS order_reference,
           coalesce(TRY_CAST(rec ->> 'orders' AS BIGINT), TRY_CAST(rec ->> 'order_count' AS BIGINT)) AS orders,
           TRY_CAST(rec ->> 'total_price' AS DOUBLE) AS total_price, rec ->> 'message' AS message, rec IS NOT NULL AS decoded, body, j
    FROM dec
),
out AS (
    SELECT message_id, receive_count, queue_name,
           CASE WHEN regexp_matches(body, '^\s*$') THEN 'empty' WHEN j IS NULL THEN 'not_json' ELSE 'not_record' END AS reason
    FROM (SELECT r.*, q.queue_name FROM records r JOIN (SELECT DISTINCT message_id, receive_count, queue_name FROM queue_messages) q USING (message_id, receive_count))
    WHERE NOT decoded
)
SELECT * FROM out
