-- one row per venue, section and dish of every distinct menu
WITH menus AS (SELECT DISTINCT cafe_name, CAST(CAST(menu AS JSON) AS MAP(VARCHAR, JSON)) AS sections FROM venue_menus),
sections AS (
    SELECT cafe_name, unnest(map_keys(sections)) AS section, unnest(map_values(sections)) AS body FROM menus
),
dishes AS (SELECT cafe_name, section, CAST(body AS MAP(VARCHAR, VARCHAR)) AS d FROM sections)
SELECT cafe_name, section, unnest(map_keys(d)) AS dish, CAST(unnest(map_values(d)) AS DECIMAL(12, 2)) AS price
FROM dishes
