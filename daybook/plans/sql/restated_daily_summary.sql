-- Deployed summary with replayed orders dropped and late items on their order's day.
WITH c AS (SELECT * FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_customers) WHERE batch_date IS NOT NULL),
o AS (SELECT * FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_orders) WHERE batch_date IS NOT NULL),
i AS (SELECT * FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_items) WHERE batch_date IS NOT NULL),
days AS (SELECT batch_date FROM c INTERSECT SELECT batch_date FROM o INTERSECT SELECT batch_date FROM i),
remaining AS (
    SELECT * FROM o WHERE coalesce(order_reference, '') = '' OR NOT EXISTS (
        SELECT 1 FROM o p WHERE p.batch_date < o.batch_date AND p.batch_date IN (FROM days) AND p.order_reference = o.order_reference
          AND p.customer_reference IS NOT DISTINCT FROM o.customer_reference AND p.order_status IS NOT DISTINCT FROM o.order_status
          AND p.order_timestamp IS NOT DISTINCT FROM o.order_timestamp)
),
order_days AS (SELECT DISTINCT order_reference, batch_date, batch_date IN (FROM days) AS complete FROM remaining WHERE order_reference <> ''),
item_days AS (
    SELECT i.batch_date, i.order_reference, bool_or(d.batch_date = i.batch_date) AS own, max(d.batch_date) FILTER (WHERE d.complete AND d.batch_date < i.batch_date) AS earlier
    FROM (SELECT DISTINCT batch_date, order_reference FROM i) i JOIN order_days d ON d.order_reference = i.order_reference GROUP BY 1, 2
),
moved AS (
    SELECT CASE WHEN m.own THEN i.batch_date ELSE coalesce(m.earlier, i.batch_date) END AS batch_date, coalesce(i.order_reference, '') AS ok,
           regexp_extract(total_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS price
    FROM i LEFT JOIN item_days m ON m.batch_date = i.batch_date AND m.order_reference = i.order_reference
),
totals AS (
    SELECT batch_date, ok, sum(CAST(nullif(price, '') AS DOUBLE)) AS total, count(*) FILTER (WHERE coalesce(price, '') = '') AS bad FROM moved GROUP BY 1, 2
),
summary AS (
    SELECT r.batch_date, coalesce(r.customer_reference, '') AS customer_reference, count(*) AS orders, CAST(sum(coalesce(t.total, 0)) AS DOUBLE) AS total_price, sum(coalesce(t.bad, 0)) AS bad
    FROM remaining r LEFT JOIN totals t ON t.batch_date = r.batch_date AND t.ok = coalesce(r.order_reference, '')
    WHERE r.batch_date IN (FROM days)
      AND EXISTS (SELECT 1 FROM c WHERE c.batch_date = r.batch_date AND coalesce(c.customer_reference, '') = coalesce(r.customer_reference, ''))
    GROUP BY 1, 2
)
SELECT batch_date, customer_reference, orders, total_price FROM summary
WHERE batch_date NOT IN (SELECT batch_date FROM summary WHERE bad > 0)
