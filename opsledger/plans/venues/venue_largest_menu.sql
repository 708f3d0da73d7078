-- pizzerias with the most pizza entries, ties kept
WITH rest AS (
    SELECT DISTINCT p.cafe_name AS name, p.type AS restaurant_type, p.latitude, p.longitude, m.menu
    FROM (SELECT DISTINCT cafe_name, type, latitude, longitude FROM venue_reports) p
    LEFT JOIN (SELECT DISTINCT cafe_name, menu FROM venue_menus) m ON m.cafe_name = p.cafe_name
),
pizza AS (
    SELECT DISTINCT name, CAST(json_extract(menu, '$."Пицца"') AS MAP(VARCHAR, VARCHAR)) AS dishes
    FROM rest WHERE restaurant_type = 'pizzeria' AND menu IS NOT NULL
),
counts AS (SELECT name, max(cardinality(dishes)) AS pizza_count FROM pizza WHERE cardinality(dishes) > 0 GROUP BY name)
SELECT name, CAST(pizza_count AS BIGINT) AS pizza_count FROM counts WHERE pizza_count = (SELECT max(pizza_count) FROM counts)
