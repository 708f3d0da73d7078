-- highest and lowest pre-discount price per origin country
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
),
countries AS (SELECT DISTINCT brand_origin AS name FROM car_sales_raw WHERE brand_origin IS NOT NULL),
brands AS (
    SELECT DISTINCT b.brand, c.name AS origin
    FROM (SELECT DISTINCT brand, coalesce(brand_origin, 'Germany') AS k FROM good) b
    LEFT JOIN countries c ON c.name = b.k
),
priced AS (
    SELECT b.origin, CASE WHEN f.discount = 100 THEN NULL ELSE CAST(
        (sign(f.price) * ((2 * abs(CAST(f.price * 10000 AS HUGEINT)) + (100 - f.discount)) // (2 * (100 - f.discount)))) * 0.01
        AS DECIMAL(11, 2)) END AS list_price
    FROM fact f JOIN brands b ON b.brand = f.brand
)
SELECT c.name AS brand_origin, max(p.list_price) AS price_max, min(p.list_price) AS price_min
FROM countries c LEFT JOIN priced p ON p.origin = c.name GROUP BY c.name
