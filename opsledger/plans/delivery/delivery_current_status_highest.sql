-- each order with the highest status id it reached
SELECT o.order_id, o.order_dt, o.final_cost, t.status_id
FROM (SELECT order_id, max(status_id) AS status_id FROM order_statuses GROUP BY order_id) t
JOIN delivery_orders o ON o.order_id = t.order_id
