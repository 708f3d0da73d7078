-- users of city 1 whose nearest birthday anniversary is within three days of 2023-12-30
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
cand AS (
    SELECT user_id, list_transform([2022, 2023, 2024], lambda y: make_date(y, month(birth_date),
           CASE WHEN month(birth_date) = 2 AND day(birth_date) = 29 AND NOT ((y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0)
                THEN 28 ELSE day(birth_date) END) - DATE '2023-12-30') AS offs
    FROM users WHERE city_id = 1 AND birth_date IS NOT NULL
),
nearest AS (SELECT user_id, (SELECT x FROM unnest(offs) t(x) ORDER BY abs(x), x LIMIT 1) AS o FROM cand)
SELECT user_id, CAST(o AS INTEGER) AS day_offset FROM nearest WHERE abs(o) <= 3
