-- the three venues with the most distinct manager phones
SELECT cafe_name AS name, count(DISTINCT manager_phone) AS managers_count
FROM venue_reports GROUP BY cafe_name ORDER BY managers_count DESC, name LIMIT 3
