-- Order rows without item rows of their reference, flagged by known customer.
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
item_refs AS (SELECT DISTINCT batch_date, coalesce(order_reference, '') AS ok FROM i),
known AS (SELECT DISTINCT batch_date, coalesce(customer_reference, '') AS ck FROM c)
SELECT o.batch_date, o.id, coalesce(o.customer_reference, '') AS customer_reference, coalesce(o.order_reference, '') AS order_reference,
       EXISTS (SELECT 1 FROM known k WHERE k.batch_date = o.batch_date AND k.ck = coalesce(o.customer_reference, '')) AS known_customer
FROM o ANTI JOIN item_refs r ON r.batch_date = o.batch_date AND r.ok = coalesce(o.order_reference, '')
