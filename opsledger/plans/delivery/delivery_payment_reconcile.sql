-- orders whose payments, cost and paid status disagree
WITH paid AS (SELECT order_id, sum(payment_sum) AS total FROM payments GROUP BY order_id),
marked AS (SELECT DISTINCT order_id FROM order_statuses WHERE status_id = 2),
all_ AS (
    SELECT coalesce(o.order_id, p.order_id) AS order_id, o.order_id AS known, m.order_id AS marked, o.final_cost, p.total
    FROM delivery_orders o FULL JOIN paid p ON p.order_id = o.order_id
    LEFT JOIN marked m ON m.order_id = coalesce(o.order_id, p.order_id)
),
issues AS (
    SELECT order_id, CASE WHEN known IS NULL THEN 'unknown_order' WHEN marked IS NOT NULL AND total IS NULL THEN 'payment_missing'
                          WHEN marked IS NULL AND total IS NOT NULL THEN 'status_missing'
                          WHEN total < final_cost THEN 'underpaid' WHEN total > final_cost THEN 'overpaid' END AS issue,
           final_cost, CAST(coalesce(total, 0) AS DECIMAL(24, 2)) AS paid_total
    FROM all_
)
SELECT * FROM issues WHERE issue IS NOT NULL
