-- sessions per visitor split at gaps over 30 minutes
WITH logs AS (SELECT DISTINCT * FROM user_logs),
marked AS (
    SELECT *, lag(datetime) OVER (PARTITION BY visitor_uuid ORDER BY datetime) AS prev FROM logs
),
starts AS (
    SELECT *, max(CASE WHEN prev IS NULL OR datetime - prev > INTERVAL 30 MINUTE THEN datetime END)
                  OVER (PARTITION BY visitor_uuid ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS session_start
    FROM marked
)
SELECT visitor_uuid, session_start, max(datetime) AS session_end, CAST(count(*) AS BIGINT) AS events,
       bool_or(event = 'checkout') AS checkout
FROM starts GROUP BY visitor_uuid, session_start
