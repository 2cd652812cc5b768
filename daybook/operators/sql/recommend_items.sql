-- Up to ten products per customer, by their strongest link from a bought product.
WITH c AS (SELECT DISTINCT customer_reference FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^customers_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_customers) WHERE batch_date IS NOT NULL),
o AS (SELECT DISTINCT customer_reference, order_reference FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^orders_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_orders) WHERE batch_date IS NOT NULL AND customer_reference <> '' AND order_reference <> ''),
lines AS (SELECT DISTINCT order_reference, item_name FROM (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_items) WHERE batch_date IS NOT NULL AND order_reference <> '' AND trim(item_name, ' ') <> ''),
names AS (SELECT item_name, count(*) AS n FROM lines GROUP BY 1),
pairs AS (
    SELECT a.item_name AS because, b.item_name AS item_name, count(*) AS baskets
    FROM lines a JOIN lines b ON a.order_reference = b.order_reference AND a.item_name <> b.item_name
    GROUP BY 1, 2
    HAVING count(*) / (SELECT count(DISTINCT order_reference) FROM lines) >= 0.001
),
links AS (SELECT p.because, p.item_name, p.baskets / n.n AS score FROM pairs p JOIN names n ON n.item_name = p.because),
bought AS (SELECT DISTINCT customer_reference, item_name FROM o JOIN c USING (customer_reference) JOIN lines USING (order_reference)),
found AS (
    SELECT b.customer_reference, l.item_name, l.score, l.because,
        row_number() OVER (PARTITION BY b.customer_reference, l.item_name ORDER BY l.score DESC, l.because) AS nth
    FROM bought b JOIN links l ON l.because = b.item_name
    ANTI JOIN bought x ON x.customer_reference = b.customer_reference AND x.item_name = l.item_name
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_reference ORDER BY score DESC, item_name) AS rank FROM found WHERE nth = 1)
SELECT customer_reference, rank, item_name, score, because FROM ranked WHERE rank <= 10
