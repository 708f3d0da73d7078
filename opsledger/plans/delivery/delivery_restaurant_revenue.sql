-- monthly portions and revenue per restaurant, each line at the price of its order's day
WITH sold AS (
    SELECT row_number() OVER () AS line, l.count AS portions, l.item, d.rest_id, CAST(o.order_dt AS DATE) AS day
    FROM order_lines l JOIN delivery_orders o ON o.order_id = l.order_id JOIN dishes d ON d.object_id = l.item
),
periods AS (SELECT object_id, unnest(prices) AS p FROM dishes),
priced AS (
    SELECT s.line, p.price FROM sold s JOIN periods ON object_id = item
    WHERE p.price IS NOT NULL AND CAST(p.date_begin AS DATE) <= day AND (p.date_end IS NULL OR CAST(p.date_end AS DATE) >= day)
    QUALIFY row_number() OVER (PARTITION BY s.line ORDER BY p.date_begin DESC, p.price DESC) = 1
)
SELECT rest_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(portions) AS DECIMAL(24, 0)) AS portions,
       CAST(coalesce(sum(CAST(portions AS DECIMAL(18, 0)) * CAST(price AS DECIMAL(14, 2))), 0) AS DECIMAL(38, 2)) AS revenue,
       count(*) FILTER (WHERE price IS NULL) AS unpriced_lines
FROM sold LEFT JOIN priced USING (line) GROUP BY ALL
