-- city 1 orders whose highest status is below 2
SELECT CAST(count(*) AS BIGINT) AS unpaid
FROM (SELECT order_id, max(status_id) AS top FROM order_statuses GROUP BY order_id) t
JOIN delivery_orders o ON o.order_id = t.order_id
WHERE o.city_id = 1 AND t.top < 2
