-- The three profiles side by side per day and customer.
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
totals AS (
    SELECT batch_date, coalesce(order_reference, '') AS ok, sum(sp) AS total, count(*) FILTER (WHERE NOT sv) AS bad
    FROM i GROUP BY 1, 2
),
per_customer AS (
    SELECT o.batch_date, coalesce(o.customer_reference, '') AS ck, count(*) AS orders,
           sum(coalesce(t.total, 0)) AS total_price, sum(coalesce(t.bad, 0)) AS bad
    FROM o LEFT JOIN totals t ON t.batch_date = o.batch_date AND t.ok = coalesce(o.order_reference, '')
    GROUP BY 1, 2
),
summary AS (
    SELECT p.* FROM per_customer p SEMI JOIN known k ON k.batch_date = p.batch_date AND k.ck = p.ck
),
aborting AS (SELECT batch_date FROM summary GROUP BY 1 HAVING sum(bad) > 0),
done AS (
    SELECT batch_date, ck AS customer_reference, CAST(orders AS BIGINT) AS orders, CAST(total_price AS DOUBLE) AS total_price
    FROM summary WHERE batch_date NOT IN (SELECT batch_date FROM aborting)
),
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
m_per AS (
    SELECT batch_date, ck, count(DISTINCT ok) FILTER (WHERE ok <> '') AS n, coalesce(sum(sp), 0) AS spend, count(*) FILTER (WHERE bad) AS bad
    FROM matches GROUP BY 1, 2
),
m AS (SELECT batch_date, ck AS customer_reference, CAST(n AS BIGINT) AS n, CAST(spend AS DOUBLE) AS spend FROM m_per
      WHERE batch_date NOT IN (SELECT batch_date FROM m_per GROUP BY 1 HAVING sum(bad) > 0)),
first_order AS (
    SELECT batch_date, ok, arg_min_null(customer_reference, id) AS ck_raw, min(id) AS order_id,
           arg_min_null(order_status, id) AS order_status, arg_min_null(order_timestamp, id) AS order_timestamp
    FROM (SELECT *, coalesce(order_reference, '') AS ok FROM o) GROUP BY 1, 2
),
grouped AS (
    SELECT i.batch_date, coalesce(i.order_reference, '') AS ok,
           CASE WHEN f.ok IS NULL THEN 'undefined' ELSE coalesce(f.ck_raw, '') END AS grp, i.lp
    FROM i LEFT JOIN first_order f ON f.batch_date = i.batch_date AND f.ok = coalesce(i.order_reference, '')
),
l AS (SELECT batch_date, grp AS customer_reference, CAST(count(DISTINCT ok) AS BIGINT) AS n, CAST(sum(lp) AS DOUBLE) AS spend FROM grouped GROUP BY 1, 2),
keys AS (SELECT batch_date, customer_reference FROM done UNION SELECT batch_date, customer_reference FROM m UNION SELECT batch_date, customer_reference FROM l)
SELECT k.batch_date, k.customer_reference, a.orders AS all_orders_count, a.total_price AS all_orders_spend,
       m.n AS matched_count, m.spend AS matched_spend, l.n AS item_led_count, l.spend AS item_led_spend,
       coalesce(a.orders IS NOT NULL AND m.n IS NOT NULL AND l.n IS NOT NULL AND a.orders = m.n AND m.n = l.n
                AND abs(a.total_price - m.spend) <= 1e-9 * greatest(abs(a.total_price), abs(m.spend))
                AND abs(m.spend - l.spend) <= 1e-9 * greatest(abs(m.spend), abs(l.spend))
                AND abs(a.total_price - l.spend) <= 1e-9 * greatest(abs(a.total_price), abs(l.spend)), false) AS agree
FROM keys k LEFT JOIN done a USING (batch_date, customer_reference) LEFT JOIN m USING (batch_date, customer_reference)
     LEFT JOIN l USING (batch_date, customer_reference)
