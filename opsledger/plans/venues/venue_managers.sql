-- distinct manager name and phone
SELECT DISTINCT manager AS name, manager_phone AS phone FROM venue_reports
