-- hours and pay from unpaid, unreviewed logs of October 2023 (both ends inclusive)
WITH per AS (
    SELECT e.id, e.name AS employee, e.rate, sum(l.work_hours) AS h
    FROM work_logs l LEFT JOIN employees e ON e.id = l.employee_id
    WHERE l.work_date BETWEEN DATE '2023-10-01' AND DATE '2023-11-01' AND NOT l.is_paid AND NOT l.required_review
    GROUP BY e.id, e.name, e.rate
)
SELECT id, employee, CAST(h AS BIGINT) AS worked_hours,
       CAST(CASE WHEN h <= 160 THEN h * rate
                 ELSE h * rate + sign((h - 160) * rate * 125) * ((2 * abs((h - 160) * rate * 125) + 100) // 200) END
            AS BIGINT) AS salary
FROM per
