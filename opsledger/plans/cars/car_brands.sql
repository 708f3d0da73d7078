-- brand with its origin; NULL origin means Germany when that country exists
WITH good AS (
    SELECT *, split_part(auto, ' ', 1) AS brand,
           substring(auto, strpos(auto, ' ') + 1, strpos(auto, ',') - strpos(auto, ' ') - 1) AS model,
           substring(auto, strpos(auto, ',') + 2) AS color
    FROM car_sales_raw
    WHERE strpos(auto, ' ') > 0 AND strpos(auto, ',') > 0
),
countries AS (SELECT DISTINCT brand_origin AS name FROM car_sales_raw WHERE brand_origin IS NOT NULL),
brands AS (
    SELECT DISTINCT b.brand, c.name AS origin
    FROM (SELECT DISTINCT brand, coalesce(brand_origin, 'Germany') AS k FROM good) b
    LEFT JOIN countries c ON c.name = b.k
)
SELECT brand, origin FROM brands
