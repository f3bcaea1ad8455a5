-- Sales series whose distinct days lack a stock record in more than 25% of cases.
WITH d AS (SELECT DISTINCT PRODUCT_ID, LOCATION_ID, PERIOD_DT FROM in_sales),
     g AS (SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT FROM d
           EXCEPT SELECT PRODUCT_ID, LOCATION_ID, PERIOD_START_DT FROM in_stock),
     t AS (SELECT PRODUCT_ID, LOCATION_ID, count(*) AS TOTAL_DATES FROM d GROUP BY ALL),
     m AS (SELECT PRODUCT_ID, LOCATION_ID, count(*) AS MISSING_DATES FROM g GROUP BY ALL)
SELECT t.PRODUCT_ID, t.LOCATION_ID, t.TOTAL_DATES, coalesce(m.MISSING_DATES, 0) AS MISSING_DATES,
       100.0 * coalesce(m.MISSING_DATES, 0) / t.TOTAL_DATES AS MISSING_PCT
FROM t LEFT JOIN m ON t.PRODUCT_ID = m.PRODUCT_ID AND t.LOCATION_ID = m.LOCATION_ID
WHERE 100 * coalesce(m.MISSING_DATES, 0) > 25 * t.TOTAL_DATES
