-- per project, the three workers with the fewest hours, more logs first on ties
WITH per AS (
    SELECT l.project_id, e.id AS employee_id, e.name, sum(l.work_hours) AS hours_count, count(*) AS logs
    FROM work_logs l LEFT JOIN employees e ON e.id = l.employee_id
    GROUP BY l.project_id, e.id, e.name
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY project_id
                                 ORDER BY hours_count, logs DESC, employee_id NULLS LAST) AS rank
    FROM per
)
SELECT project_id, CAST(rank AS INTEGER) AS rank, employee_id, name, CAST(hours_count AS BIGINT) AS hours_count
FROM ranked WHERE rank <= 3
