-- per order: highest status, its latest time, and distinct status rows
WITH d AS (SELECT DISTINCT order_id, status_id, status_dt FROM order_statuses),
top AS (SELECT order_id, max(status_id) AS status_id, count(*) AS events FROM d GROUP BY order_id)
SELECT t.order_id, t.status_id, max(d.status_dt) AS status_dt, CAST(t.events AS BIGINT) AS events
FROM top t JOIN d ON d.order_id = t.order_id AND d.status_id = t.status_id
GROUP BY t.order_id, t.status_id, t.events
