-- Order rows whose timestamp is missing, mis-scaled, stale or in the future.
WITH o_all AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date
    FROM daily_orders
),
o AS (SELECT * FROM o_all WHERE batch_date IS NOT NULL),
classed AS (
    SELECT batch_date, id, order_timestamp,
           CASE WHEN order_timestamp IS NULL THEN 'missing'
                WHEN order_timestamp < 1000000000 THEN 'nine_digits'
                WHEN order_timestamp >= 1000000000000 THEN 'milliseconds'
                WHEN order_timestamp < epoch(CAST(batch_date AS TIMESTAMP)) - 2 * 86400 THEN 'stale'
                WHEN order_timestamp >= epoch(CAST(batch_date AS TIMESTAMP)) + 86400 THEN 'future' END AS anomaly
    FROM o
)
SELECT * FROM classed WHERE anomaly IS NOT NULL
