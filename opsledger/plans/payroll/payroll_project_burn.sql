-- per project and month: hours, running total, estimate and whether it is exceeded
WITH monthly AS (
    SELECT project_id, CAST(date_trunc('month', work_date) AS DATE) AS month, sum(work_hours) AS hours
    FROM work_logs GROUP BY project_id, date_trunc('month', work_date)
),
burned AS (
    SELECT *, sum(hours) OVER (PARTITION BY project_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS cumulative_hours
    FROM monthly
)
SELECT b.project_id, b.month, CAST(b.hours AS BIGINT) AS hours, CAST(b.cumulative_hours AS BIGINT) AS cumulative_hours,
       p.estimated_time, b.cumulative_hours > p.estimated_time AS over_estimate
FROM burned b LEFT JOIN projects p ON p.id = b.project_id
