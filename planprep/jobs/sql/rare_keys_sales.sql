-- Product-location series of sales seen on two or fewer distinct days.
SELECT PRODUCT_ID, LOCATION_ID, count(DISTINCT PERIOD_DT) AS PERIOD_COUNT
FROM in_sales WHERE PRODUCT_ID IS NOT NULL AND LOCATION_ID IS NOT NULL
GROUP BY PRODUCT_ID, LOCATION_ID HAVING count(DISTINCT PERIOD_DT) <= 2
