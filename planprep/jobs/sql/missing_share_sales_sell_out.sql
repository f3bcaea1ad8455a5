-- Distinct product-location-days of each table and how many the other lacks.
WITH s AS (
SELECT 'in_sales && in_sell_out' AS INPUT_TABLE,
       CAST((SELECT count(*) FROM (SELECT DISTINCT PRODUCT_ID, LOCATION_ID, PERIOD_DT FROM in_sales)) AS BIGINT) AS TOTAL_KEYS,
       CAST((SELECT count(*) FROM (SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sales EXCEPT SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sell_out)) AS BIGINT) AS GAP_KEYS
UNION ALL
SELECT 'in_sell_out && in_sales' AS INPUT_TABLE,
       CAST((SELECT count(*) FROM (SELECT DISTINCT PRODUCT_ID, LOCATION_ID, PERIOD_DT FROM in_sell_out)) AS BIGINT) AS TOTAL_KEYS,
       CAST((SELECT count(*) FROM (SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sell_out EXCEPT SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sales)) AS BIGINT) AS GAP_KEYS
)
SELECT INPUT_TABLE, TOTAL_KEYS, GAP_KEYS,
       CASE WHEN TOTAL_KEYS = 0 THEN NULL ELSE 100.0 * GAP_KEYS / TOTAL_KEYS END AS MISSING_PCT,
       100 * GAP_KEYS > 2 * TOTAL_KEYS AS EXCEEDS
FROM s
