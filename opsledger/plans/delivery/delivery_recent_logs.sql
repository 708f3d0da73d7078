-- log rows whose event day is after 2023-12-24
SELECT * FROM user_logs WHERE CAST(datetime AS DATE) > DATE '2023-12-24'
