-- managers who ran two venues at once; a spell ends where another manager reported in between
WITH days AS (SELECT DISTINCT cafe_name, manager_phone, report_date FROM venue_reports WHERE manager_phone IS NOT NULL),
steps AS (SELECT *, lag(report_date) OVER (PARTITION BY cafe_name, manager_phone ORDER BY report_date) AS previous FROM days),
starts AS (
    SELECT *, previous IS NULL OR EXISTS (
        SELECT 1 FROM days o WHERE o.cafe_name = s.cafe_name AND o.manager_phone <> s.manager_phone
            AND o.report_date > s.previous AND o.report_date < s.report_date) AS opens
    FROM steps s
),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY cafe_name, manager_phone ORDER BY report_date) AS spell FROM starts),
spells AS (SELECT cafe_name, manager_phone, min(report_date) AS a, max(report_date) AS z FROM numbered GROUP BY cafe_name, manager_phone, spell)
SELECT x.manager_phone, (SELECT min(manager) FROM venue_reports r WHERE r.manager_phone = x.manager_phone) AS manager,
       x.cafe_name AS venue_1, y.cafe_name AS venue_2, greatest(x.a, y.a) AS overlap_start, least(x.z, y.z) AS overlap_end
FROM spells x JOIN spells y ON x.manager_phone = y.manager_phone AND x.cafe_name < y.cafe_name AND x.a <= y.z AND y.a <= x.z
