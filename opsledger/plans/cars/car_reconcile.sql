-- raw sales that the normalised tables cannot rebuild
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
rebuilt AS (
    SELECT DISTINCT f.brand || ' ' || f.model || ', ' || f.color AS auto, f.gasoline_consumption, f.price,
           f.discount, f.date, f.phone, b.origin AS brand_origin
    FROM fact f JOIN brands b ON b.brand = f.brand
),
found AS (
    SELECT DISTINCT id, auto, gasoline_consumption, price, discount, date, phone,
           coalesce(brand_origin, 'Germany') AS brand_origin
    FROM car_sales_raw
)
SELECT DISTINCT id, auto FROM found f
WHERE NOT EXISTS (
    SELECT 1 FROM rebuilt r
    WHERE r.auto IS NOT DISTINCT FROM f.auto
      AND r.gasoline_consumption IS NOT DISTINCT FROM f.gasoline_consumption
      AND r.price IS NOT DISTINCT FROM f.price AND r.discount IS NOT DISTINCT FROM f.discount
      AND r.date IS NOT DISTINCT FROM f.date AND r.phone IS NOT DISTINCT FROM f.phone
      AND r.brand_origin IS NOT DISTINCT FROM f.brand_origin)
