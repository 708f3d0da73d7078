-- the order with the smallest id and its time
SELECT order_id, order_dt FROM delivery_orders WHERE order_id = (SELECT min(order_id) FROM delivery_orders)
