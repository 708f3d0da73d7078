-- distinct non-NULL daily checks per venue
WITH sales AS (
    SELECT DISTINCT cafe_name AS venue_name, report_date AS date, avg_check
    FROM venue_reports WHERE avg_check IS NOT NULL
)
SELECT venue_name, date, avg_check FROM sales
