-- share of open-ended prices above 1000
WITH periods AS (SELECT unnest(prices) AS p FROM dishes)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE p.price > 1000) AS DOUBLE) / count(*) END AS share
FROM periods WHERE p.date_end IS NULL
