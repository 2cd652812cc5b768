-- Order references held by two or more distinct lines of one day.
WITH o_all AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date
    FROM daily_orders
),
o AS (SELECT * FROM o_all WHERE batch_date IS NOT NULL),
lines AS (SELECT DISTINCT batch_date, order_reference, id, coalesce(customer_reference, '') AS ck FROM o WHERE coalesce(order_reference, '') <> '')
SELECT batch_date, order_reference, CAST(count(DISTINCT id) AS BIGINT) AS lines, CAST(count(DISTINCT ck) AS BIGINT) AS customers,
       CAST(min(id) AS BIGINT) AS first_id, CAST(max(id) AS BIGINT) AS last_id
FROM lines GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
