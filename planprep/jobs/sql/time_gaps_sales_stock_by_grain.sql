-- Sales dates missing from stock at product-date and at location-date grain.
SELECT 'product_date' AS GRAIN, PRODUCT_ID, CAST(NULL AS BIGINT) AS LOCATION_ID, PERIOD_DT
FROM (SELECT PRODUCT_ID, PERIOD_DT FROM in_sales EXCEPT SELECT PRODUCT_ID, PERIOD_START_DT FROM in_stock)
UNION ALL
SELECT 'location_date' AS GRAIN, CAST(NULL AS BIGINT) AS PRODUCT_ID, LOCATION_ID, PERIOD_DT
FROM (SELECT LOCATION_ID, PERIOD_DT FROM in_sales EXCEPT SELECT LOCATION_ID, PERIOD_START_DT FROM in_stock)
