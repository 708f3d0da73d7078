-- log rows from midnight of 2023-12-24 onward
SELECT * FROM user_logs WHERE datetime >= TIMESTAMP '2023-12-24 00:00:00'
