-- daily shares of spicy, fish and meat lines for users aged 20 to 29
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
),
placed AS (
    SELECT o.order_id, CAST(o.order_dt AS DATE) AS day,
           CAST(floor((20240101 - (year(u.birth_date) * 10000 + month(u.birth_date) * 100 + day(u.birth_date))) / 10000.0) AS INTEGER) AS age
    FROM delivery_orders o JOIN users u ON u.user_id = o.user_id
    WHERE o.order_dt < TIMESTAMP '2024-01-01' AND u.birth_date IS NOT NULL
),
per_order AS (
    SELECT l.order_id, count(*) AS n, sum(d.spicy) AS s, sum(d.fish) AS f, sum(d.meat) AS m
    FROM order_lines l JOIN dishes d ON d.object_id = l.item GROUP BY l.order_id
)
SELECT o.day, '20-30' AS age, CAST(CASE WHEN sum(p.n) > 0 THEN (200 * sum(p.s) + sum(p.n)) // (2 * sum(p.n)) END AS INTEGER) AS spicy, CAST(CASE WHEN sum(p.n) > 0 THEN (200 * sum(p.f) + sum(p.n)) // (2 * sum(p.n)) END AS INTEGER) AS fish, CAST(CASE WHEN sum(p.n) > 0 THEN (200 * sum(p.m) + sum(p.n)) // (2 * sum(p.n)) END AS INTEGER) AS meat
FROM placed o LEFT JOIN per_order p ON p.order_id = o.order_id
WHERE o.age >= 20 AND o.age < 30 GROUP BY o.day
