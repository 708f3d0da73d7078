-- offending key counts of the normalised venue tables
WITH rest AS (
    SELECT DISTINCT p.cafe_name AS name, p.type AS restaurant_type, p.latitude, p.longitude, m.menu
    FROM (SELECT DISTINCT cafe_name, type, latitude, longitude FROM venue_reports) p
    LEFT JOIN (SELECT DISTINCT cafe_name, menu FROM venue_menus) m ON m.cafe_name = p.cafe_name
),
sales AS (
    SELECT DISTINCT cafe_name AS venue_name, report_date AS date, avg_check
    FROM venue_reports WHERE avg_check IS NOT NULL
)
SELECT 'restaurant_name_unique' AS rule, CAST(count(*) AS BIGINT) AS violations FROM (SELECT name FROM rest WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'restaurant_type_domain', count(DISTINCT name) FROM rest WHERE restaurant_type IS NULL OR restaurant_type NOT IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
UNION ALL SELECT 'manager_phone_unique', count(*) FROM (SELECT manager_phone FROM venue_reports WHERE manager_phone IS NOT NULL GROUP BY manager_phone HAVING count(DISTINCT manager) > 1)
UNION ALL SELECT 'sales_key_unique', count(*) FROM (SELECT venue_name, date FROM sales GROUP BY venue_name, date HAVING count(*) > 1)
UNION ALL SELECT 'sales_check_not_null', count(*) FROM (SELECT DISTINCT venue_name, date FROM sales WHERE avg_check IS NULL)
