-- Exact distinct order references per valid day and customer reference.
WITH o_all AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date
    FROM daily_orders
),
o AS (SELECT * FROM o_all WHERE batch_date IS NOT NULL),
counted AS (
    SELECT batch_date, customer_reference, CAST(count(DISTINCT order_reference) AS BIGINT) AS distinct_orders
    FROM o WHERE customer_reference IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM counted
