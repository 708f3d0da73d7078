-- current status rows of the orders of the user who placed the first order
WITH own AS (SELECT * FROM delivery_orders WHERE user_id = (SELECT user_id FROM delivery_orders ORDER BY order_id LIMIT 1))
SELECT o.order_id, o.order_dt, o.final_cost, s.status_id
FROM own o JOIN order_statuses s ON s.order_id = o.order_id
WHERE s.status_dt = (SELECT max(t.status_dt) FROM order_statuses t WHERE t.order_id = o.order_id)
