-- Status versions per customer over its listed days.
WITH c_all AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date
    FROM daily_customers
),
c AS (SELECT * FROM c_all WHERE batch_date IS NOT NULL),
last AS (
    SELECT batch_date, customer_reference, arg_max_null(status, id) AS status
    FROM c WHERE coalesce(customer_reference, '') <> '' GROUP BY 1, 2
),
flagged AS (
    SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS rn FROM last
    WINDOW w AS (PARTITION BY customer_reference ORDER BY batch_date)
),
starts AS (SELECT * FROM flagged WHERE rn = 1 OR prev IS DISTINCT FROM status)
SELECT customer_reference, batch_date AS valid_from, status,
       lead(batch_date) OVER (PARTITION BY customer_reference ORDER BY batch_date) AS valid_to,
       lead(batch_date) OVER (PARTITION BY customer_reference ORDER BY batch_date) IS NULL AS is_current
FROM starts
