-- Orphan item rows whose order appeared in an earlier day's orders file.
WITH o_all AS (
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
o AS (SELECT * FROM o_all WHERE batch_date IS NOT NULL),
i AS (SELECT * FROM i_all WHERE batch_date IS NOT NULL),
refs AS (SELECT DISTINCT batch_date, order_reference FROM o WHERE coalesce(order_reference, '') <> ''),
orphans AS (
    SELECT i.batch_date, i.id, i.order_reference FROM i
    ANTI JOIN refs r ON r.batch_date = i.batch_date AND r.order_reference = i.order_reference
    WHERE coalesce(i.order_reference, '') <> ''
),
latest AS (
    SELECT x.batch_date, x.order_reference, max(r.batch_date) AS order_day
    FROM (SELECT DISTINCT batch_date, order_reference FROM orphans) x
    JOIN refs r ON r.order_reference = x.order_reference AND r.batch_date < x.batch_date
    GROUP BY 1, 2
)
SELECT x.batch_date, x.id, x.order_reference, l.order_day
FROM orphans x JOIN latest l USING (batch_date, order_reference)
