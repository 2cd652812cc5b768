-- Matched summary: order-item-customer matches with null and '' as one missing key.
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
mi AS (SELECT batch_date, coalesce(nullif(order_reference, ''), '') AS ok, sp,
              (total_price IS NULL OR regexp_matches(total_price, '^\s*$')) AS skipped, sv FROM i),
mo AS (SELECT batch_date, coalesce(nullif(order_reference, ''), '') AS ok, coalesce(nullif(customer_reference, ''), '') AS ck FROM o),
mc AS (SELECT batch_date, coalesce(nullif(customer_reference, ''), '') AS ck FROM c),
matches AS (
    SELECT mo.batch_date, mo.ck, mo.ok, mi.sp, (NOT mi.skipped AND NOT mi.sv) AS bad
    FROM mo JOIN mi ON mi.batch_date = mo.batch_date AND mi.ok = mo.ok
            JOIN mc ON mc.batch_date = mo.batch_date AND mc.ck = mo.ck
    WHERE mo.ck <> ''
),
per_customer AS (
    SELECT batch_date, ck, count(DISTINCT ok) FILTER (WHERE ok <> '') AS n, coalesce(sum(sp), 0) AS total_price,
           count(*) FILTER (WHERE bad) AS bad
    FROM matches GROUP BY 1, 2
),
aborting AS (SELECT batch_date FROM per_customer GROUP BY 1 HAVING sum(bad) > 0)
SELECT batch_date, ck AS customer_reference, CAST(n AS BIGINT) AS order_reference, CAST(total_price AS DOUBLE) AS total_price
FROM per_customer WHERE batch_date NOT IN (SELECT batch_date FROM aborting)
