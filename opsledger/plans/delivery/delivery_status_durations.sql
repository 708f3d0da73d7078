-- median minutes between consecutive statuses, by city and order day
WITH steps AS (SELECT DISTINCT order_id, status_id, status_dt FROM order_statuses),
gaps AS (
    SELECT order_id, epoch_us(status_dt) - lag(epoch_us(status_dt)) OVER (PARTITION BY order_id ORDER BY status_dt) AS gap
    FROM steps
)
SELECT o.city_id, CAST(o.order_dt AS DATE) AS day, median(g.gap / 60000000.0) AS median_minutes
FROM gaps g JOIN delivery_orders o ON o.order_id = g.order_id
WHERE g.gap IS NOT NULL GROUP BY ALL
