-- the five dishes that share the most orders with each dish
WITH basket AS (SELECT DISTINCT order_id, item FROM order_lines WHERE item IN (SELECT object_id FROM dishes)),
pairs AS (
    SELECT a.item AS object_id, b.item AS companion_id, count(*) AS together
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.item <> b.item GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY together DESC, companion_id) AS rank FROM pairs)
SELECT r.object_id, CAST(r.rank AS INT) AS rank, r.companion_id, r.together, r.together / s.orders AS share
FROM ranked r JOIN (SELECT item, count(*) AS orders FROM basket GROUP BY item) s ON s.item = r.object_id
WHERE r.rank <= 5
