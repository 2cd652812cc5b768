-- Order references present on two or more batch days.
WITH o_all AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date
    FROM daily_orders
),
o AS (SELECT * FROM o_all WHERE batch_date IS NOT NULL),
keyed AS (SELECT * FROM o WHERE coalesce(order_reference, '') <> '')
SELECT order_reference, list_sort(list(DISTINCT batch_date)) AS days, CAST(count(*) AS BIGINT) AS lines
FROM keyed GROUP BY 1 HAVING count(DISTINCT batch_date) >= 2
