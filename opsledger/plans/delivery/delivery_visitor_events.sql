-- events of the busiest visitor
WITH top AS (
    SELECT visitor_uuid FROM user_logs GROUP BY visitor_uuid ORDER BY count(*) DESC, visitor_uuid LIMIT 1
)
SELECT event, datetime FROM user_logs WHERE visitor_uuid = (SELECT visitor_uuid FROM top)
