-- customers of every raw row, leading title skipped
WITH customers AS (
    SELECT DISTINCT
        CASE WHEN lower(split_part(person, ' ', 1)) IN ('mrs.', 'mr.', 'dr.', 'miss')
             THEN split_part(person, ' ', 2) ELSE split_part(person, ' ', 1) END AS first_name,
        CASE WHEN lower(split_part(person, ' ', 1)) IN ('mrs.', 'mr.', 'dr.', 'miss')
             THEN split_part(person, ' ', 3) ELSE split_part(person, ' ', 2) END AS last_name,
        phone
    FROM car_sales_raw
)
SELECT first_name, last_name, phone FROM customers
