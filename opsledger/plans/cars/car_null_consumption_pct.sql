-- whole-number share of model rows without consumption
WITH good AS (
    SELECT *, split_part(auto, ' ', 1) AS brand,
           substring(auto, strpos(auto, ' ') + 1, strpos(auto, ',') - strpos(auto, ' ') - 1) AS model,
           substring(auto, strpos(auto, ',') + 2) AS color
    FROM car_sales_raw
    WHERE strpos(auto, ' ') > 0 AND strpos(auto, ',') > 0
),
models AS (SELECT DISTINCT brand, model, gasoline_consumption FROM good)
SELECT CAST(CASE WHEN count(*) = 0 THEN NULL ELSE (200 * count(*) FILTER (WHERE gasoline_consumption IS NULL) + count(*)) // (2 * count(*)) END AS INTEGER) AS nulls_percentage_gasoline_consumption
FROM models
