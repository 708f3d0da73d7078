-- distinct colours of parseable rows
WITH good AS (
    SELECT *, split_part(auto, ' ', 1) AS brand,
           substring(auto, strpos(auto, ' ') + 1, strpos(auto, ',') - strpos(auto, ' ') - 1) AS model,
           substring(auto, strpos(auto, ',') + 2) AS color
    FROM car_sales_raw
    WHERE strpos(auto, ' ') > 0 AND strpos(auto, ',') > 0
)
SELECT DISTINCT color FROM good
