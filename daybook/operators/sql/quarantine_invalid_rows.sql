-- Rows set aside by the validation rules, with one reason each.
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
)
SELECT 'daily_customers' AS "table", id, file_name, reason FROM (
    SELECT id, file_name,
           CASE WHEN batch_date IS NULL THEN 'bad_file_name'
                WHEN customer_reference IS NULL OR trim(customer_reference) = '' THEN 'blank_key'
                WHEN row_number() OVER (PARTITION BY id, first_name, last_name, customer_reference, status, file_name, landed_at) > 1 THEN 'repeated_line' END AS reason
    FROM c_all
) WHERE reason IS NOT NULL
UNION ALL
SELECT 'daily_orders' AS "table", id, file_name, reason FROM (
    SELECT id, file_name,
           CASE WHEN batch_date IS NULL THEN 'bad_file_name'
                WHEN customer_reference IS NULL OR trim(customer_reference) = '' OR order_reference IS NULL OR trim(order_reference) = '' THEN 'blank_key'
                WHEN row_number() OVER (PARTITION BY id, customer_reference, order_status, order_reference, order_timestamp, file_name, landed_at) > 1 THEN 'repeated_line' END AS reason
    FROM o_all
) WHERE reason IS NOT NULL
UNION ALL
SELECT 'daily_items' AS "table", id, file_name, reason FROM (
    SELECT id, file_name,
           CASE WHEN batch_date IS NULL THEN 'bad_file_name'
                WHEN order_reference IS NULL OR trim(order_reference) = '' THEN 'blank_key'
                WHEN NOT sv THEN 'bad_price' WHEN row_number() OVER (PARTITION BY id, order_reference, item_name, quantity, total_price, file_name, landed_at) > 1 THEN 'repeated_line' END AS reason
    FROM i_all
) WHERE reason IS NOT NULL
