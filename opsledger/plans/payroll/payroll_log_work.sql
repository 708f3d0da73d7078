-- decision per time entry, as of 2023-10-20
SELECT l.id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN l.work_hours > 16 OR l.work_date >= DATE '2023-10-13' END AS required_review
FROM (
    SELECT l.*, CASE WHEN l.work_hours IS NULL OR l.work_hours NOT BETWEEN 1 AND 24 THEN 'invalid_hours'
                     WHEN p.id IS NOT NULL AND NOT p.is_active THEN 'project_closed' END AS reason
    FROM work_logs l LEFT JOIN projects p ON p.id = l.project_id
) l
