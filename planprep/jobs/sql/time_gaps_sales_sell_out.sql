-- Distinct product-location-days of the first table missing from the second (NULL equals NULL).
SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sales EXCEPT SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sell_out
