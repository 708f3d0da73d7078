-- one row per distinct (id, rule) broken by a raw row
SELECT DISTINCT id, rule FROM (
    SELECT id, 'auto_unparsed' AS rule FROM car_sales_raw
    WHERE auto IS NULL OR strpos(auto, ' ') = 0 OR strpos(auto, ',') = 0
    UNION ALL SELECT id, 'auto_too_long' FROM car_sales_raw WHERE length(auto) > 30
    UNION ALL SELECT id, 'person_too_long' FROM car_sales_raw WHERE length(person) > 30
    UNION ALL SELECT id, 'phone_too_long' FROM car_sales_raw WHERE length(phone) > 30
    UNION ALL SELECT id, 'price_missing' FROM car_sales_raw WHERE price IS NULL
    UNION ALL SELECT id, 'consumption_range' FROM car_sales_raw
    WHERE gasoline_consumption IS NOT NULL AND (gasoline_consumption <= 0 OR gasoline_consumption > 100)
    UNION ALL SELECT id, 'discount_range' FROM car_sales_raw
    WHERE discount IS NULL OR discount < 0 OR discount > 100
    UNION ALL SELECT id, 'id_conflict' FROM (SELECT DISTINCT * FROM car_sales_raw) d
    GROUP BY id HAVING count(*) > 1
) v
