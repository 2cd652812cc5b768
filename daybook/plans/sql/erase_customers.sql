-- Rows of customers whose newest status is Inactive or Closed, in every table.
WITH newest AS (
    SELECT customer_reference, status, row_number() OVER (PARTITION BY customer_reference ORDER BY batch_date DESC, id DESC) AS nth
    FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_customers) WHERE batch_date IS NOT NULL AND customer_reference <> ''
),
gone AS (SELECT customer_reference FROM newest WHERE nth = 1 AND status IN ('Inactive', 'Closed')),
o AS (SELECT id, order_reference, coalesce(customer_reference IN (FROM gone), false) AS erased FROM daily_orders),
lost AS (SELECT order_reference FROM o WHERE order_reference <> '' GROUP BY 1 HAVING bool_and(erased)),
named AS (
    SELECT DISTINCT t.text
    FROM (SELECT body AS text FROM queue_messages UNION SELECT payload FROM outbox_sends) t
    JOIN gone ON contains(t.text, '"' || customer_reference) AND regexp_matches(t.text, '"' || regexp_escape(customer_reference) || '\\*"')
)
SELECT 'daily_customers' AS "table", CAST(id AS VARCHAR) AS row_id FROM daily_customers WHERE customer_reference IN (FROM gone)
UNION ALL SELECT 'daily_orders', CAST(id AS VARCHAR) FROM o WHERE erased
UNION ALL SELECT 'daily_items', CAST(id AS VARCHAR) FROM daily_items WHERE order_reference IN (FROM lost)
UNION ALL SELECT 'queue_messages', message_id FROM queue_messages WHERE body IN (FROM named)
UNION ALL SELECT 'outbox_sends', CAST(send_id AS VARCHAR) FROM outbox_sends WHERE payload IN (FROM named)
