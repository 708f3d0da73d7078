-- mean price per brand and year, rounded once
WITH good AS (
    SELECT *, split_part(auto, ' ', 1) AS brand,
           substring(auto, strpos(auto, ' ') + 1, strpos(auto, ',') - strpos(auto, ' ') - 1) AS model,
           substring(auto, strpos(auto, ',') + 2) AS color
    FROM car_sales_raw
    WHERE strpos(auto, ' ') > 0 AND strpos(auto, ',') > 0
),
customers AS (
    SELECT DISTINCT
        CASE WHEN lower(split_part(person, ' ', 1)) IN ('mrs.', 'mr.', 'dr.', 'miss')
             THEN split_part(person, ' ', 2) ELSE split_part(person, ' ', 1) END AS first_name,
        CASE WHEN lower(split_part(person, ' ', 1)) IN ('mrs.', 'mr.', 'dr.', 'miss')
             THEN split_part(person, ' ', 3) ELSE split_part(person, ' ', 2) END AS last_name,
        phone
    FROM car_sales_raw
),
models AS (SELECT DISTINCT brand, model, gasoline_consumption FROM good),
colors AS (SELECT DISTINCT color FROM good),
fact AS (
    SELECT DISTINCT g.brand, g.model, m.gasoline_consumption, g.color, c.first_name, c.last_name,
           g.phone, g.price, g.discount, g.date
    FROM good g
    JOIN models m ON m.brand = g.brand AND m.model = g.model
    JOIN colors k ON k.color = g.color
    JOIN customers c ON c.phone = g.phone
)
SELECT brand AS brand_name, CAST(year(date) AS INTEGER) AS year,
       CAST((sign(sum(price * 100)) * ((2 * abs(CAST(sum(price * 100) AS HUGEINT)) + count(price)) // (2 * count(price)))) * 0.01 AS DECIMAL(9, 2)) AS price_avg
FROM fact GROUP BY brand, year(date)
