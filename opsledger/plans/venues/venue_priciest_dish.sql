-- per pizzeria, the pizza whose price text is greatest
WITH rest AS (
    SELECT DISTINCT p.cafe_name AS name, p.type AS restaurant_type, p.latitude, p.longitude, m.menu
    FROM (SELECT DISTINCT cafe_name, type, latitude, longitude FROM venue_reports) p
    LEFT JOIN (SELECT DISTINCT cafe_name, menu FROM venue_menus) m ON m.cafe_name = p.cafe_name
),
pizza AS (
    SELECT DISTINCT name, CAST(json_extract(menu, '$."Пицца"') AS MAP(VARCHAR, VARCHAR)) AS dishes
    FROM rest WHERE restaurant_type = 'pizzeria' AND menu IS NOT NULL
),
items AS (SELECT name, unnest(map_keys(dishes)) AS pizza_name, unnest(map_values(dishes)) AS price FROM pizza),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY price DESC, pizza_name) AS r FROM items)
SELECT name, 'Пицца' AS dish_type, pizza_name, price FROM ranked WHERE r = 1
