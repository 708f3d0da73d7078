-- merged daily sales: the check when all reports agree, else NULL with a conflict flag
SELECT cafe_name AS venue_name, report_date AS date,
       CASE WHEN min(avg_check) = max(avg_check) THEN min(avg_check) END AS avg_check,
       min(avg_check) <> max(avg_check) AS conflict
FROM venue_reports WHERE avg_check IS NOT NULL GROUP BY cafe_name, report_date
