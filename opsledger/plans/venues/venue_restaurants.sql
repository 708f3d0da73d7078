-- distinct venue points with every distinct menu of the venue
WITH rest AS (
    SELECT DISTINCT p.cafe_name AS name, p.type AS restaurant_type, p.latitude, p.longitude, m.menu
    FROM (SELECT DISTINCT cafe_name, type, latitude, longitude FROM venue_reports) p
    LEFT JOIN (SELECT DISTINCT cafe_name, menu FROM venue_menus) m ON m.cafe_name = p.cafe_name
)
SELECT name, restaurant_type, latitude, longitude, menu FROM rest
