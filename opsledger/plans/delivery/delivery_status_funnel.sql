-- per city and order day: orders and how many reached each status
WITH flags AS (SELECT order_id, bool_or(status_id = 1) AS s1, bool_or(status_id = 2) AS s2, bool_or(status_id = 3) AS s3, bool_or(status_id = 4) AS s4, bool_or(status_id = 5) AS s5, bool_or(status_id = 6) AS s6 FROM order_statuses GROUP BY order_id)
SELECT o.city_id, CAST(o.order_dt AS DATE) AS day, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE f.s1) AS BIGINT) AS reached_1,
       CAST(count(*) FILTER (WHERE f.s2) AS BIGINT) AS reached_2,
       CAST(count(*) FILTER (WHERE f.s3) AS BIGINT) AS reached_3,
       CAST(count(*) FILTER (WHERE f.s4) AS BIGINT) AS reached_4,
       CAST(count(*) FILTER (WHERE f.s5) AS BIGINT) AS reached_5,
       CAST(count(*) FILTER (WHERE f.s6) AS BIGINT) AS reached_6
FROM delivery_orders o LEFT JOIN flags f ON f.order_id = o.order_id
GROUP BY o.city_id, CAST(o.order_dt AS DATE)
