-- per arrival day and event: distinct log ids and distinct visitors
SELECT log_date, event, CAST(count(DISTINCT log_id) AS BIGINT) AS events,
       CAST(count(DISTINCT visitor_uuid) AS BIGINT) AS visitors
FROM user_logs GROUP BY log_date, event
