-- Per sell-out series with both ids set: distinct non-null days and rows.
SELECT PRODUCT_ID, LOCATION_ID, count(DISTINCT PERIOD_DT) AS PERIOD_COUNT, count(*) AS ROW_COUNT
FROM in_sell_out
WHERE PRODUCT_ID IS NOT NULL AND LOCATION_ID IS NOT NULL
GROUP BY PRODUCT_ID, LOCATION_ID
