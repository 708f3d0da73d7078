-- mean open-ended price of fish, meat and spicy dishes
WITH periods AS (SELECT fish, meat, spicy, unnest(prices) AS p FROM dishes),
open_ AS (SELECT fish, meat, spicy, p.price AS price FROM periods WHERE p.date_end IS NULL),
cats AS (
    SELECT 'average price with fish' AS label, price FROM open_ WHERE fish = 1
    UNION ALL SELECT 'average price with meat', price FROM open_ WHERE meat = 1
    UNION ALL SELECT 'average price of spicy food', price FROM open_ WHERE spicy = 1
),
labels AS (SELECT * FROM (VALUES ('average price with fish'), ('average price with meat'),
                                 ('average price of spicy food')) v(label))
SELECT l.label, CASE WHEN count(c.price) = 0 THEN NULL ELSE CAST(
    (sign(sum(c.price)) * ((2 * abs(CAST(sum(c.price) * 1000000 AS HUGEINT)) + count(c.price)) // (2 * count(c.price)))) * 0.000001
    AS DECIMAL(20, 6)) END AS avg_price
FROM labels l LEFT JOIN cats c ON c.label = l.label GROUP BY l.label
