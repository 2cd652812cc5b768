-- One customer row per day and reference, the largest id winning.
WITH c_all AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date
    FROM daily_customers
),
c AS (SELECT * FROM c_all WHERE batch_date IS NOT NULL),
last AS (
    SELECT batch_date, coalesce(customer_reference, '') AS customer_reference, max(id) AS id,
           arg_max_null(first_name, id) AS first_name, arg_max_null(last_name, id) AS last_name, arg_max_null(status, id) AS status
    FROM c GROUP BY 1, 2
)
SELECT * FROM last
