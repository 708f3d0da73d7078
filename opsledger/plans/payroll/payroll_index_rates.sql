-- rates raised 2 percent, 4 percent when strictly below the rounded mean
WITH mean AS (SELECT (2 * sum(rate) + count(rate)) // (2 * count(rate)) AS m FROM employees)
SELECT id, CAST(CASE WHEN rate < (SELECT m FROM mean)
                     THEN sign(rate * 104) * ((2 * abs(rate * 104) + 100) // 200)
                     ELSE sign(rate * 102) * ((2 * abs(rate * 102) + 100) // 200) END AS INTEGER) AS new_rate
FROM employees
