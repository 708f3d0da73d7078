-- distinct non-null brand origins
SELECT DISTINCT brand_origin AS name FROM car_sales_raw WHERE brand_origin IS NOT NULL
