-- row counts of the tables the normalising load writes
WITH rows_ AS (SELECT DISTINCT * FROM car_sales_raw),
good AS (
    SELECT *, split_part(auto, ' ', 1) AS brand,
           substring(auto, strpos(auto, ' ') + 1, strpos(auto, ',') - strpos(auto, ' ') - 1) AS model,
           substring(auto, strpos(auto, ',') + 2) AS color
    FROM rows_
    WHERE strpos(auto, ' ') > 0 AND strpos(auto, ',') > 0
),
customers AS (
    SELECT DISTINCT
        CASE WHEN lower(split_part(person, ' ', 1)) IN ('mrs.', 'mr.', 'dr.', 'miss')
             THEN split_part(person, ' ', 2) ELSE split_part(person, ' ', 1) END AS first_name,
        CASE WHEN lower(split_part(person, ' ', 1)) IN ('mrs.', 'mr.', 'dr.', 'miss')
             THEN split_part(person, ' ', 3) ELSE split_part(person, ' ', 2) END AS last_name,
        phone
    FROM good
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
countries AS (SELECT DISTINCT brand_origin AS name FROM good WHERE brand_origin IS NOT NULL),
brands AS (
    SELECT DISTINCT b.brand, c.name AS origin
    FROM (SELECT DISTINCT brand, coalesce(brand_origin, 'Germany') AS k FROM good) b
    LEFT JOIN countries c ON c.name = b.k
)
SELECT 'countries' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM countries
UNION ALL SELECT 'brands', count(*) FROM brands
UNION ALL SELECT 'models', count(*) FROM models
UNION ALL SELECT 'colors', count(*) FROM colors
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'sales', count(*) FROM fact
UNION ALL SELECT 'quarantine', count(*) FROM rows_ WHERE NOT coalesce(strpos(auto, ' ') > 0 AND strpos(auto, ',') > 0, false)
