-- per user: orders, paid orders, spend on paid orders, first and last order
WITH paid AS (SELECT DISTINCT order_id FROM order_statuses WHERE status_id = 2)
SELECT o.user_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(p.order_id) AS BIGINT) AS paid_orders,
       CAST(coalesce(sum(CASE WHEN p.order_id IS NOT NULL THEN o.final_cost END), 0) AS DECIMAL(24, 2)) AS spend,
       min(o.order_dt) AS first_order, max(o.order_dt) AS last_order
FROM delivery_orders o LEFT JOIN paid p ON p.order_id = o.order_id GROUP BY o.user_id
