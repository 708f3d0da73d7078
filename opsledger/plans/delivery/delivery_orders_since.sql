-- orders placed after midnight of 2023-12-31
SELECT order_id FROM delivery_orders WHERE order_dt > TIMESTAMP '2023-12-31 00:00:00'
