-- offending row counts across the delivery tables
WITH raw_users AS (
    SELECT lower(regexp_replace(user_id, '^\s+|\s+$', '', 'g')) AS uid, first_name, last_name, city_id, gender,
           birth_date, regexp_replace(birth_date, '^\s+|\s+$', '', 'g') AS bt
    FROM delivery_users
),
checked AS (
    SELECT *, CASE WHEN regexp_full_match(bt, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(bt, '%Y-%m-%d') AS DATE) END AS bd,
           coalesce(regexp_full_match(uid, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false) AS id_ok
    FROM raw_users
),
users AS (
    SELECT uid AS user_id, first_name, last_name, city_id, gender, bd AS birth_date FROM checked
    WHERE id_ok AND NOT (birth_date IS NOT NULL AND bd IS NULL)
)
SELECT 'status_unknown_order' AS rule, CAST(count(*) AS BIGINT) AS violations FROM order_statuses
WHERE order_id NOT IN (SELECT order_id FROM delivery_orders)
UNION ALL SELECT 'status_repeated_row', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM order_statuses GROUP BY order_id, status_id, status_dt)
UNION ALL SELECT 'status_time_regression', count(*) FROM order_statuses s
WHERE EXISTS (SELECT 1 FROM order_statuses p WHERE p.order_id = s.order_id AND p.status_id < s.status_id AND p.status_dt > s.status_dt)
UNION ALL SELECT 'line_unknown_order', count(*) FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM delivery_orders)
UNION ALL SELECT 'line_unknown_dish', count(*) FROM order_lines WHERE item NOT IN (SELECT object_id FROM dishes)
UNION ALL SELECT 'order_unknown_user', count(*) FROM delivery_orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT 'user_rejected', (SELECT count(*) FROM delivery_users) - (SELECT count(*) FROM users)
UNION ALL SELECT 'dish_without_open_price', count(*) FROM dishes WHERE len(list_filter(prices, lambda p: p.date_end IS NULL)) = 0
