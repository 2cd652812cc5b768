-- Latest consumed customer summary per customer.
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
once AS (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY receive_count) = 1),
cust AS (SELECT * FROM once WHERE decoded AND type = 'customer_message')
SELECT customer_reference, arg_max_null(sent_at, (sent_at, message_id)) AS sent_at, arg_max_null(message_id, (sent_at, message_id)) AS message_id,
       arg_max_null(orders, (sent_at, message_id)) AS orders, arg_max_null(total_price, (sent_at, message_id)) AS total_price,
       CAST(count(*) AS BIGINT) AS messages
FROM cust GROUP BY 1
