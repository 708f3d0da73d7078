-- first and last report of each manager phone at each venue
SELECT cafe_name AS venue_name, manager_phone, min(report_date) AS start_date, max(report_date) AS end_date
FROM venue_reports GROUP BY cafe_name, manager_phone
