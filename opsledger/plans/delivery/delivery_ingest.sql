-- row counts of the tables the delivery ingest writes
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
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM users
UNION ALL SELECT 'users_rejected', (SELECT count(*) FROM delivery_users) - (SELECT count(*) FROM users)
UNION ALL SELECT 'orders', count(*) FROM delivery_orders
UNION ALL SELECT 'order_statuses', count(*) FROM (SELECT DISTINCT * FROM order_statuses)
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'dishes', count(*) FROM dishes
UNION ALL SELECT 'dish_prices', sum(len(prices)) FROM dishes
UNION ALL SELECT 'user_logs', count(DISTINCT log_id) FROM user_logs
