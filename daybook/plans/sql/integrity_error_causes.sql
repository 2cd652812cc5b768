-- Integrity errors of complete days with the likely cause of each.
WITH c AS (SELECT * FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_customers) WHERE batch_date IS NOT NULL),
o AS (SELECT * FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_orders) WHERE batch_date IS NOT NULL),
i AS (SELECT * FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_items) WHERE batch_date IS NOT NULL),
days AS (SELECT batch_date FROM c INTERSECT SELECT batch_date FROM o INTERSECT SELECT batch_date FROM i),
errors AS (
    SELECT batch_date, 'Customer reference not found in customers.' AS message, id, coalesce(customer_reference, '') AS reference, 'c' AS kind
    FROM o WHERE batch_date IN (FROM days)
      AND NOT EXISTS (SELECT 1 FROM c WHERE c.batch_date = o.batch_date AND coalesce(c.customer_reference, '') = coalesce(o.customer_reference, ''))
    UNION ALL
    SELECT batch_date, 'Order reference not found in orders.', id, coalesce(order_reference, ''), 'o'
    FROM i WHERE batch_date IN (FROM days)
      AND NOT EXISTS (SELECT 1 FROM o WHERE o.batch_date = i.batch_date AND coalesce(o.order_reference, '') = coalesce(i.order_reference, ''))
),
listed AS (
    SELECT DISTINCT 'c' AS kind, batch_date, customer_reference AS reference FROM c WHERE customer_reference IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'o', batch_date, order_reference FROM o WHERE order_reference IS NOT NULL
),
alike AS (
    SELECT kind, batch_date, lower(trim(reference, ' ')) AS spelling, min(reference) AS suggestion FROM listed GROUP BY ALL
),
elsewhere AS (
    SELECT e.kind, e.batch_date, e.reference,
           coalesce(max(l.batch_date) FILTER (WHERE l.batch_date < e.batch_date), min(l.batch_date) FILTER (WHERE l.batch_date > e.batch_date)) AS found_on
    FROM (SELECT DISTINCT kind, batch_date, reference FROM errors) e JOIN listed l ON l.kind = e.kind AND l.reference = e.reference
    GROUP BY ALL
)
SELECT e.batch_date, e.message, e.id, e.reference,
       CASE WHEN trim(e.reference, ' ') = '' THEN 'blank' WHEN a.suggestion IS NOT NULL THEN 'spelling' WHEN w.found_on IS NOT NULL THEN 'other_day' ELSE 'unknown' END AS cause,
       CASE WHEN trim(e.reference, ' ') <> '' THEN a.suggestion END AS suggestion,
       CASE WHEN trim(e.reference, ' ') <> '' AND a.suggestion IS NULL THEN w.found_on END AS found_on
FROM errors e
LEFT JOIN alike a ON a.kind = e.kind AND a.batch_date = e.batch_date AND a.spelling = lower(trim(e.reference, ' '))
LEFT JOIN elsewhere w ON w.kind = e.kind AND w.batch_date = e.batch_date AND w.reference = e.reference
