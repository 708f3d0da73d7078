-- status rows of city 1 orders that never reached status 2
SELECT CAST(count(*) AS BIGINT) AS unpaid
FROM order_statuses s JOIN delivery_orders o ON o.order_id = s.order_id
WHERE o.city_id = 1 AND s.order_id NOT IN (SELECT order_id FROM order_statuses WHERE status_id = 2)
