-- Which entities have rows for each batch day.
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
presence AS (
    SELECT batch_date, list_sort(list(DISTINCT entity)) AS present FROM (
        SELECT batch_date, 'customers' AS entity FROM c_all WHERE batch_date IS NOT NULL
        UNION ALL SELECT batch_date, 'orders' FROM o_all WHERE batch_date IS NOT NULL
        UNION ALL SELECT batch_date, 'items' FROM i_all WHERE batch_date IS NOT NULL
    ) GROUP BY 1
)
SELECT batch_date, present, list_sort(list_filter(['customers', 'items', 'orders'], lambda e: NOT list_contains(present, e))) AS missing,
       len(present) = 3 AS complete
FROM presence
