-- One current record per order over all batch days.
WITH c AS (SELECT * FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_customers) WHERE batch_date IS NOT NULL AND customer_reference <> ''),
o AS (SELECT * FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_orders) WHERE batch_date IS NOT NULL AND order_reference <> ''),
i AS (SELECT DISTINCT id, order_reference, total_price FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_items) WHERE batch_date IS NOT NULL AND order_reference <> ''),
days AS (SELECT order_reference, min(batch_date) AS first_day, max(batch_date) AS last_day FROM o GROUP BY 1),
newest AS (
    SELECT order_reference, customer_reference, order_status, order_timestamp,
        row_number() OVER (PARTITION BY order_reference ORDER BY batch_date DESC, id DESC) AS nth
    FROM o
),
statuses AS (
    SELECT customer_reference, batch_date, status, row_number() OVER (PARTITION BY customer_reference, batch_date ORDER BY id DESC) AS nth FROM c
),
totals AS (
    SELECT order_reference, count(*) AS lines,
        sum(CASE WHEN regexp_matches(total_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(total_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) AS spend,
        count(*) FILTER (NOT coalesce(regexp_matches(total_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'), false)) AS bad_prices
    FROM i GROUP BY 1
)
SELECT order_reference, first_day, last_day, n.customer_reference, order_status, order_timestamp, s.status AS customer_status,
    coalesce(lines, 0) AS lines, coalesce(spend, 0) AS spend, coalesce(bad_prices, 0) AS bad_prices
FROM days d
JOIN (SELECT * FROM newest WHERE nth = 1) n USING (order_reference)
ASOF LEFT JOIN (SELECT * FROM statuses WHERE nth = 1) s ON s.customer_reference = n.customer_reference AND s.batch_date <= d.last_day
LEFT JOIN totals USING (order_reference)
