-- Each reference's newest known customer record.
WITH c_all AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date
    FROM daily_customers
),
c AS (SELECT * FROM c_all WHERE batch_date IS NOT NULL),
last AS (
    SELECT batch_date, customer_reference, arg_max_null(first_name, id) AS first_name, arg_max_null(last_name, id) AS last_name,
           arg_max_null(status, id) AS status
    FROM c WHERE coalesce(customer_reference, '') <> '' GROUP BY 1, 2
)
SELECT customer_reference, arg_max_null(first_name, batch_date) AS first_name, arg_max_null(last_name, batch_date) AS last_name,
       arg_max_null(status, batch_date) AS status, min(batch_date) AS first_seen, max(batch_date) AS last_seen
FROM last GROUP BY 1
