-- Item-led summary: each item under its first order's customer, 'undefined' without an order.
WITH c_all AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date
    FROM daily_customers
),
o_all AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date
    FROM daily_orders
),
i_all AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date,
        coalesce(regexp_matches(total_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'), false) AS sv,
        CASE WHEN regexp_matches(total_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(total_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS sp,
        coalesce(TRY_CAST(nullif(regexp_extract(coalesce(total_price, ''), '^\s*([+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?))', 1), '') AS DOUBLE), 0.0) AS lp
    FROM daily_items
),
days AS (
    SELECT batch_date FROM c_all WHERE batch_date IS NOT NULL
    INTERSECT SELECT batch_date FROM o_all WHERE batch_date IS NOT NULL
    INTERSECT SELECT batch_date FROM i_all WHERE batch_date IS NOT NULL
),
c AS (SELECT * FROM c_all WHERE batch_date IN (SELECT batch_date FROM days)),
o AS (SELECT * FROM o_all WHERE batch_date IN (SELECT batch_date FROM days)),
i AS (SELECT * FROM i_all WHERE batch_date IN (SELECT batch_date FROM days)),
first_order AS (
    SELECT batch_date, ok, arg_min_null(customer_reference, id) AS ck_raw, min(id) AS order_id,
           arg_min_null(order_status, id) AS order_status, arg_min_null(order_timestamp, id) AS order_timestamp
    FROM (SELECT *, coalesce(order_reference, '') AS ok FROM o) GROUP BY 1, 2
),
grouped AS (
    SELECT i.batch_date, coalesce(i.order_reference, '') AS ok,
           CASE WHEN f.ok IS NULL THEN 'undefined' ELSE coalesce(f.ck_raw, '') END AS grp, i.lp
    FROM i LEFT JOIN first_order f ON f.batch_date = i.batch_date AND f.ok = coalesce(i.order_reference, '')
)
SELECT batch_date, grp AS customer_reference, CAST(count(DISTINCT ok) AS BIGINT) AS order_count, CAST(sum(lp) AS DOUBLE) AS total_price
FROM grouped GROUP BY 1, 2
