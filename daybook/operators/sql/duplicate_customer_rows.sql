-- Customer references listed more than once in one day's file.
WITH c_all AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date
    FROM daily_customers
),
c AS (SELECT * FROM c_all WHERE batch_date IS NOT NULL),
keyed AS (SELECT * FROM c WHERE coalesce(customer_reference, '') <> '')
SELECT batch_date, customer_reference, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       count(DISTINCT (coalesce(first_name, chr(0)), coalesce(last_name, chr(0)), coalesce(status, chr(0)))) > 1 AS conflicting
FROM keyed GROUP BY 1, 2 HAVING count(*) >= 2
