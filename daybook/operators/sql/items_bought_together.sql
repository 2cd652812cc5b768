-- Pairs of item names in at least one of a thousand baskets.
WITH lines AS (
    SELECT DISTINCT order_reference, item_name FROM daily_items
    WHERE strftime(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1)
      AND order_reference <> '' AND trim(item_name, ' ') <> ''
),
total AS (SELECT count(DISTINCT order_reference) AS n FROM lines),
names AS (SELECT item_name, count(*) AS n FROM lines GROUP BY 1),
pairs AS (
    SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS baskets
    FROM lines a JOIN lines b ON a.order_reference = b.order_reference AND a.item_name < b.item_name
    GROUP BY 1, 2
)
SELECT item_a, item_b, baskets, baskets / total.n AS support, baskets / a.n AS confidence_a, baskets / b.n AS confidence_b,
       (baskets / total.n) / ((a.n / total.n) * (b.n / total.n)) AS lift
FROM pairs, total, names a, names b
WHERE a.item_name = item_a AND b.item_name = item_b AND baskets / total.n >= 0.001
