-- offending row counts of the payroll tables
SELECT 'log_unknown_employee' AS rule, CAST(count(*) AS BIGINT) AS violations FROM work_logs
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL)
UNION ALL SELECT 'log_unknown_project', count(*) FROM work_logs
WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM projects WHERE id IS NOT NULL)
UNION ALL SELECT 'log_hours_range', count(*) FROM work_logs WHERE work_hours NOT BETWEEN 1 AND 24
UNION ALL SELECT 'log_created_before_work', count(*) FROM work_logs WHERE created_at < CAST(work_date AS TIMESTAMP)
UNION ALL SELECT 'employee_rate_missing', count(*) FROM employees WHERE rate IS NULL
UNION ALL SELECT 'employee_email_missing', count(*) FROM employees WHERE email IS NULL
UNION ALL SELECT 'project_estimate_missing', count(*) FROM projects WHERE estimated_time IS NULL
