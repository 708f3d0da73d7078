-- users of city 1 born within three days of 2000-03-01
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
SELECT user_id, CAST(DATE '2000-03-01' - birth_date AS INTEGER) AS day_offset FROM users
WHERE city_id = 1 AND birth_date BETWEEN DATE '2000-02-27' AND DATE '2000-03-04'
