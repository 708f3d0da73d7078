-- every rate scaled by 1 percent, rounded half away from zero
SELECT id, rate,
       CAST(sign(rate * 101) * ((2 * abs(rate * 101) + 100) // 200) AS INTEGER) AS scaled_rate
FROM employees
