-- Item lines priced at least ten times above or below their product's median price.
WITH dated AS (SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y'), '%d%m%Y') = regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1) THEN CAST(try_strptime(regexp_extract(file_name, '^items_([0-9]{8})\.csv$', 1), '%d%m%Y') AS DATE) END AS batch_date FROM daily_items),
lines AS (
    SELECT DISTINCT id, batch_date, item_name, regexp_extract(total_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS number
    FROM dated
    WHERE batch_date IS NOT NULL AND trim(item_name, ' ') <> '' AND regexp_matches(total_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$')
),
priced AS (SELECT *, CAST(number AS DECIMAL(26, 12)) AS exact FROM lines WHERE CAST(number AS DOUBLE) > 0),
sorted AS (SELECT item_name, list_sort(list(exact)) AS p FROM priced GROUP BY 1 HAVING count(*) >= 10),
usual AS (SELECT item_name, p[(len(p) + 1) // 2] + p[len(p) // 2 + 1] AS twice FROM sorted)
SELECT id, batch_date, item_name, CAST(number AS DOUBLE) AS price, CAST(twice AS DOUBLE) / 2 AS usual_price
FROM priced JOIN usual USING (item_name)
WHERE 2 * exact >= 10 * twice OR 20 * exact <= twice
