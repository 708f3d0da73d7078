-- top three venues of each type by mean daily check, NULL first
WITH rest AS (
    SELECT DISTINCT p.cafe_name AS name, p.type AS restaurant_type, p.latitude, p.longitude, m.menu
    FROM (SELECT DISTINCT cafe_name, type, latitude, longitude FROM venue_reports) p
    LEFT JOIN (SELECT DISTINCT cafe_name, menu FROM venue_menus) m ON m.cafe_name = p.cafe_name
),
sales AS (
    SELECT DISTINCT cafe_name AS venue_name, report_date AS date, avg_check
    FROM venue_reports WHERE avg_check IS NOT NULL
),
means AS (SELECT venue_name AS name, CAST((sign(sum(avg_check * 100)) * ((2 * abs(CAST(sum(avg_check * 100) AS HUGEINT)) + count(avg_check)) // (2 * count(avg_check)))) * 0.01 AS DECIMAL(8, 2)) AS avg_check FROM sales GROUP BY venue_name),
ranked AS (
    SELECT v.name, v.restaurant_type, m.avg_check,
           row_number() OVER (PARTITION BY v.restaurant_type ORDER BY m.avg_check DESC NULLS FIRST, v.name) AS rank
    FROM (SELECT DISTINCT name, restaurant_type FROM rest) v LEFT JOIN means m ON m.name = v.name
)
SELECT name, restaurant_type, CASE restaurant_type WHEN 'coffee_shop' THEN 'Кофейня' WHEN 'restaurant' THEN 'Ресторан' WHEN 'bar' THEN 'Бар' WHEN 'pizzeria' THEN 'Пиццерия' END AS type_label, avg_check, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 3
