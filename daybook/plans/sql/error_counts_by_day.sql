-- Error counts per complete day, profile and rule.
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
known AS (SELECT DISTINCT batch_date, coalesce(customer_reference, '') AS ck FROM c),
refs AS (SELECT DISTINCT batch_date, coalesce(order_reference, '') AS ok FROM o),
errors AS (
    SELECT o.batch_date, 'error_message' AS type, coalesce(o.customer_reference, '') AS customer_reference,
           coalesce(o.order_reference, '') AS order_reference, 'Customer reference not found in customers.' AS message
    FROM o ANTI JOIN known k ON k.batch_date = o.batch_date AND k.ck = coalesce(o.customer_reference, '')
    UNION ALL
    SELECT i.batch_date, 'error_message', CAST(NULL AS VARCHAR), coalesce(i.order_reference, ''), 'Order reference not found in orders.'
    FROM i ANTI JOIN refs r ON r.batch_date = i.batch_date AND r.ok = coalesce(i.order_reference, '')
),
mknown AS (SELECT DISTINCT batch_date, coalesce(nullif(customer_reference, ''), '') AS ck FROM c),
mrefs AS (SELECT DISTINCT batch_date, coalesce(nullif(order_reference, ''), '') AS ok FROM o),
merrors AS (
    SELECT o.batch_date, 'error_message' AS type, nullif(o.customer_reference, '') AS customer_reference,
           nullif(o.order_reference, '') AS order_reference, 'Customer reference not found in customers.' AS message
    FROM o ANTI JOIN mknown k ON k.batch_date = o.batch_date AND k.ck = coalesce(nullif(o.customer_reference, ''), '')
    UNION ALL
    SELECT i.batch_date, 'error_message', CAST(NULL AS VARCHAR), nullif(i.order_reference, ''), 'Order reference not found in orders.'
    FROM i ANTI JOIN mrefs r ON r.batch_date = i.batch_date AND r.ok = coalesce(nullif(i.order_reference, ''), '')
),
first_order AS (
    SELECT batch_date, ok, arg_min_null(customer_reference, id) AS ck_raw, min(id) AS order_id,
           arg_min_null(order_status, id) AS order_status, arg_min_null(order_timestamp, id) AS order_timestamp
    FROM (SELECT *, coalesce(order_reference, '') AS ok FROM o) GROUP BY 1, 2
),
item_errs AS (
    SELECT batch_date, 'error_message' AS type, CAST(NULL AS VARCHAR) AS customer_reference, coalesce(order_reference, '') AS order_reference,
           'Total price should not be negative.' AS message
    FROM i WHERE lp < 0
    UNION ALL
    SELECT i.batch_date, 'error_message', CAST(NULL AS VARCHAR), coalesce(i.order_reference, ''), 'Customer reference is undefined.'
    FROM i LEFT JOIN first_order f ON f.batch_date = i.batch_date AND f.ok = coalesce(i.order_reference, '')
    WHERE f.ok IS NULL OR coalesce(f.ck_raw, '') = ''
),
tagged AS (
    SELECT batch_date, 'all_orders' AS profile, message, order_reference FROM errors
    UNION ALL SELECT batch_date, 'matched', message, order_reference FROM merrors
    UNION ALL SELECT batch_date, 'item_led', message, order_reference FROM item_errs
)
SELECT batch_date, profile, message, CAST(count(*) AS BIGINT) AS errors,
       CAST(count(DISTINCT order_reference) + max(CASE WHEN order_reference IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders
FROM tagged GROUP BY 1, 2, 3
