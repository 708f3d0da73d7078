-- districts with the most and the fewest venues strictly inside
WITH rest AS (
    SELECT DISTINCT p.cafe_name AS name, p.type AS restaurant_type, p.latitude, p.longitude, m.menu
    FROM (SELECT DISTINCT cafe_name, type, latitude, longitude FROM venue_reports) p
    LEFT JOIN (SELECT DISTINCT cafe_name, menu FROM venue_menus) m ON m.cafe_name = p.cafe_name
),
grid AS (
    SELECT 'D_' || r || '_' || c AS district_name,
           55.55::DOUBLE + 0.074::DOUBLE * r::DOUBLE AS lat0, 55.55::DOUBLE + 0.074::DOUBLE * (r + 1)::DOUBLE AS lat1,
           37.35::DOUBLE + 0.1::DOUBLE * c::DOUBLE AS lon0, 37.35::DOUBLE + 0.1::DOUBLE * (c + 1)::DOUBLE AS lon1
    FROM range(5) a(r), range(5) b(c)
),
pts AS (SELECT DISTINCT name, latitude, longitude FROM rest),
counts AS (
    SELECT g.district_name, CAST(count(DISTINCT p.name) AS BIGINT) AS restaurants_count
    FROM grid g LEFT JOIN pts p ON p.latitude > g.lat0 AND p.latitude < g.lat1 AND p.longitude > g.lon0 AND p.longitude < g.lon1
    GROUP BY g.district_name
)
SELECT * FROM (SELECT * FROM counts ORDER BY restaurants_count DESC, district_name LIMIT 1)
UNION
SELECT * FROM (SELECT * FROM counts ORDER BY restaurants_count, district_name LIMIT 1)
