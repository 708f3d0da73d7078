-- row counts of the tables the venue load writes: sales from accepted reports, the others from all of a known type
WITH rows_ AS (SELECT DISTINCT * FROM venue_reports),
conflicts AS (
    SELECT cafe_name, report_date FROM rows_ WHERE avg_check IS NOT NULL
    GROUP BY cafe_name, report_date HAVING count(DISTINCT avg_check) > 1
),
flagged AS (
    SELECT r.*, r.type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria') AS known, (r.type NOT IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria') OR r.avg_check IS NULL
                 OR r.manager_phone IS NULL OR c.cafe_name IS NOT NULL) AS bad
    FROM rows_ r LEFT JOIN conflicts c ON c.cafe_name = r.cafe_name AND c.report_date = r.report_date
),
ok AS (SELECT * FROM flagged WHERE NOT bad),
known AS (SELECT * FROM flagged WHERE known),
menus AS (SELECT DISTINCT cafe_name, menu FROM venue_menus WHERE json_valid(menu) AND json_type(menu) = 'OBJECT'),
rest AS (
    SELECT DISTINCT p.cafe_name, p.type, p.latitude, p.longitude, m.menu
    FROM (SELECT DISTINCT cafe_name, type, latitude, longitude FROM known) p
    LEFT JOIN menus m ON m.cafe_name = p.cafe_name
)
SELECT 'restaurants' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM rest
UNION ALL SELECT 'managers', count(*) FROM (SELECT DISTINCT manager, manager_phone FROM known)
UNION ALL SELECT 'manager_work_dates', count(*) FROM (SELECT DISTINCT cafe_name, manager_phone FROM known)
UNION ALL SELECT 'sales', count(*) FROM (SELECT DISTINCT cafe_name, report_date, avg_check FROM ok)
UNION ALL SELECT 'rejected', count(*) FROM flagged WHERE bad
