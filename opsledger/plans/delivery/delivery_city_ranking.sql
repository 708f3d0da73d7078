-- cities by revenue in January 2023
WITH r AS (
    SELECT city_id, sum(final_cost) AS revenue FROM delivery_orders
    WHERE order_dt >= TIMESTAMP '2023-01-01' AND order_dt < TIMESTAMP '2023-02-01' GROUP BY city_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, city_id) AS INTEGER) AS position, city_id,
       CAST(revenue AS DECIMAL(24, 2)) AS revenue
FROM r
