-- one row per log id
SELECT DISTINCT * FROM user_logs
