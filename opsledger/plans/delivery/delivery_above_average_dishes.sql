-- dish names whose items sold more than the mean per sold item
WITH totals AS (SELECT item, sum(count) AS total FROM order_lines GROUP BY item),
stats AS (SELECT sum(total) AS s, count(*) AS n FROM totals),
above AS (SELECT t.* FROM totals t, stats WHERE t.total * stats.n > stats.s)
SELECT d.name, CAST(sum(a.total) AS DECIMAL(24, 0)) AS orders_quantity
FROM above a JOIN dishes d ON d.object_id = a.item GROUP BY d.name
