-- users of each first-order month who ordered again in later months
WITH first AS (SELECT user_id, date_trunc('month', min(order_dt)) AS cohort FROM delivery_orders GROUP BY user_id),
size AS (SELECT cohort, count(*) AS cohort_users FROM first GROUP BY cohort)
SELECT CAST(f.cohort AS DATE) AS cohort, CAST(date_diff('month', f.cohort, o.order_dt) AS INT) AS months_after,
       any_value(s.cohort_users) AS cohort_users, count(DISTINCT o.user_id) AS active_users,
       count(DISTINCT o.user_id) / any_value(s.cohort_users) AS retention
FROM delivery_orders o JOIN first f ON f.user_id = o.user_id JOIN size s ON s.cohort = f.cohort
GROUP BY 1, 2
