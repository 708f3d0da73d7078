-- yearly mean check with the previous present year and the change in percent
WITH rest AS (
    SELECT DISTINCT p.cafe_name AS name, p.type AS restaurant_type, p.latitude, p.longitude, m.menu
    FROM (SELECT DISTINCT cafe_name, type, latitude, longitude FROM venue_reports) p
    LEFT JOIN (SELECT DISTINCT cafe_name, menu FROM venue_menus) m ON m.cafe_name = p.cafe_name
),
sales AS (
    SELECT DISTINCT cafe_name AS venue_name, report_date AS date, avg_check
    FROM venue_reports WHERE avg_check IS NOT NULL
),
yearly AS (
    SELECT venue_name AS name, CAST(year(date) AS INTEGER) AS year, CAST((sign(sum(avg_check * 100)) * ((2 * abs(CAST(sum(avg_check * 100) AS HUGEINT)) + count(avg_check)) // (2 * count(avg_check)))) * 0.01 AS DECIMAL(8, 2)) AS avg_check
    FROM sales GROUP BY venue_name, year(date)
),
kept AS (SELECT *, lag(avg_check) OVER (PARTITION BY name ORDER BY year) AS previous_avg_check FROM yearly WHERE year <> 2023)
SELECT k.year, k.name, v.restaurant_type, CASE restaurant_type WHEN 'coffee_shop' THEN 'Кофейня' WHEN 'restaurant' THEN 'Ресторан' WHEN 'bar' THEN 'Бар' WHEN 'pizzeria' THEN 'Пиццерия' END AS type_label, k.avg_check, k.previous_avg_check,
       CASE WHEN k.previous_avg_check IS NULL OR k.previous_avg_check = 0 THEN NULL ELSE CAST(
           (sign(k.avg_check - k.previous_avg_check) * ((2 * abs(CAST((k.avg_check - k.previous_avg_check) * 10000000000 AS HUGEINT)) + CAST(k.previous_avg_check * 100 AS HUGEINT)) // (2 * CAST(k.previous_avg_check * 100 AS HUGEINT)))) * 0.000001
       AS DECIMAL(20, 6)) END AS change_pct
FROM kept k JOIN (SELECT DISTINCT name, restaurant_type FROM rest) v ON v.name = k.name
