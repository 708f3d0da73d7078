-- status rows at each order's latest status time, ties and repeats kept
SELECT o.order_id, o.order_dt, o.final_cost, s.status_id
FROM order_statuses s
JOIN (SELECT order_id, max(status_dt) AS m FROM order_statuses GROUP BY order_id) t
  ON t.order_id = s.order_id AND t.m = s.status_dt
JOIN delivery_orders o ON o.order_id = s.order_id
