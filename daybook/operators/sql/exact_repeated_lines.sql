-- Per table and file: lines and surplus copies of identical lines.
SELECT 'daily_customers' AS "table", file_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) - count(DISTINCT (id, first_name, last_name, customer_reference, status, landed_at)) AS BIGINT) AS surplus
FROM daily_customers GROUP BY file_name HAVING count(*) - count(DISTINCT (id, first_name, last_name, customer_reference, status, landed_at)) > 0
UNION ALL
SELECT 'daily_orders', file_name, count(*), count(*) - count(DISTINCT (id, customer_reference, order_status, order_reference, order_timestamp, landed_at))
FROM daily_orders GROUP BY file_name HAVING count(*) - count(DISTINCT (id, customer_reference, order_status, order_reference, order_timestamp, landed_at)) > 0
UNION ALL
SELECT 'daily_items', file_name, count(*), count(*) - count(DISTINCT (id, order_reference, item_name, quantity, total_price, landed_at))
FROM daily_items GROUP BY file_name HAVING count(*) - count(DISTINCT (id, order_reference, item_name, quantity, total_price, landed_at)) > 0
