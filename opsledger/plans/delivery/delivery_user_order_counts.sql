-- orders per user id
SELECT user_id, CAST(count(*) AS BIGINT) AS orders FROM delivery_orders GROUP BY user_id
