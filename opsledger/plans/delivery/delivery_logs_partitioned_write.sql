-- distinct log ids per quarter of the arrival day
SELECT year(log_date) || '-Q' || quarter(log_date) AS quarter, CAST(count(DISTINCT log_id) AS BIGINT) AS rows
FROM user_logs GROUP BY 1
