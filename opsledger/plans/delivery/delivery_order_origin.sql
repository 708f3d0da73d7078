-- the last app event of each order's user up to the order
WITH last AS (
    SELECT o.order_id, arg_max(l, (l.datetime, l.log_id)) AS l
    FROM delivery_orders o JOIN user_logs l ON l.user_id = o.user_id AND l.datetime <= o.order_dt
    GROUP BY o.order_id
)
SELECT o.order_id, l.visitor_uuid, l.event, l.datetime AS event_dt,
       date_diff('microsecond', l.datetime, o.order_dt) / 60000000 AS minutes
FROM delivery_orders o LEFT JOIN last USING (order_id)
