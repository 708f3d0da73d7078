-- mean price of periods valid on 2023-06-01 per restaurant
WITH periods AS (SELECT d.rest_id, unnest(d.prices) AS p FROM dishes d),
valid AS (
    SELECT rest_id, p.price AS price FROM periods
    WHERE CAST(p.date_begin AS DATE) <= DATE '2023-06-01'
      AND (p.date_end IS NULL OR CAST(p.date_end AS DATE) >= DATE '2023-06-01')
)
SELECT rest_id, CAST((sign(sum(price)) * ((2 * abs(CAST(sum(price) * 1000000 AS HUGEINT)) + count(*)) // (2 * count(*)))) * 0.000001 AS DECIMAL(20, 6)) AS avg_price
FROM valid GROUP BY rest_id
