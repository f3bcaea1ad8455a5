-- Gated gap rows and rare-id rows between sales and sell-out, both directions, threshold 2.
WITH shares AS (
SELECT 'in_sales && in_sell_out' AS INPUT_TABLE,
       CAST((SELECT count(*) FROM (SELECT DISTINCT PRODUCT_ID, LOCATION_ID, PERIOD_DT FROM in_sales)) AS BIGINT) AS TOTAL_KEYS,
       CAST((SELECT count(*) FROM (SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sales EXCEPT SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sell_out)) AS BIGINT) AS GAP_KEYS
UNION ALL
SELECT 'in_sell_out && in_sales' AS INPUT_TABLE,
       CAST((SELECT count(*) FROM (SELECT DISTINCT PRODUCT_ID, LOCATION_ID, PERIOD_DT FROM in_sell_out)) AS BIGINT) AS TOTAL_KEYS,
       CAST((SELECT count(*) FROM (SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sell_out EXCEPT SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sales)) AS BIGINT) AS GAP_KEYS
)
SELECT g.PRODUCT_ID, g.LOCATION_ID, g.PERIOD_DT, 'in_sales && in_sell_out' AS INPUT_TABLE, CAST(2 AS DOUBLE) AS INPUT_VALUE,
       'time_cross_consistency' AS WARNING_TYPE,
       CAST(s.GAP_KEYS AS VARCHAR) || ' records (' ||
       CAST(((2000 * s.GAP_KEYS + s.TOTAL_KEYS) // (2 * s.TOTAL_KEYS)) // 10 AS VARCHAR) || '.' ||
       CAST(((2000 * s.GAP_KEYS + s.TOTAL_KEYS) // (2 * s.TOTAL_KEYS)) % 10 AS VARCHAR) ||
       '%) from in_sales missing in in_sell_out' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sales EXCEPT SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sell_out) g,
     (SELECT * FROM shares WHERE INPUT_TABLE = 'in_sales && in_sell_out') s
WHERE 100 * s.GAP_KEYS > 2 * s.TOTAL_KEYS
UNION ALL
SELECT PRODUCT_ID, LOCATION_ID, CAST(NULL AS DATE) AS PERIOD_DT, 'in_sales' AS INPUT_TABLE, CAST(2 AS DOUBLE) AS INPUT_VALUE,
       'time_cross_consistency' AS WARNING_TYPE, 'ID appears in 2 or fewer time periods in in_sales' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID, count(DISTINCT PERIOD_DT) AS PERIOD_COUNT
FROM in_sales WHERE PRODUCT_ID IS NOT NULL AND LOCATION_ID IS NOT NULL
GROUP BY PRODUCT_ID, LOCATION_ID HAVING count(DISTINCT PERIOD_DT) <= 2)
UNION ALL
SELECT g.PRODUCT_ID, g.LOCATION_ID, g.PERIOD_DT, 'in_sell_out && in_sales' AS INPUT_TABLE, CAST(2 AS DOUBLE) AS INPUT_VALUE,
       'time_cross_consistency' AS WARNING_TYPE,
       CAST(s.GAP_KEYS AS VARCHAR) || ' records (' ||
       CAST(((2000 * s.GAP_KEYS + s.TOTAL_KEYS) // (2 * s.TOTAL_KEYS)) // 10 AS VARCHAR) || '.' ||
       CAST(((2000 * s.GAP_KEYS + s.TOTAL_KEYS) // (2 * s.TOTAL_KEYS)) % 10 AS VARCHAR) ||
       '%) from in_sell_out missing in in_sales' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sell_out EXCEPT SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sales) g,
     (SELECT * FROM shares WHERE INPUT_TABLE = 'in_sell_out && in_sales') s
WHERE 100 * s.GAP_KEYS > 2 * s.TOTAL_KEYS
UNION ALL
SELECT PRODUCT_ID, LOCATION_ID, CAST(NULL AS DATE) AS PERIOD_DT, 'in_sell_out' AS INPUT_TABLE, CAST(2 AS DOUBLE) AS INPUT_VALUE,
       'time_cross_consistency' AS WARNING_TYPE, 'ID appears in 2 or fewer time periods in in_sell_out' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID, count(DISTINCT PERIOD_DT) AS PERIOD_COUNT
FROM in_sell_out WHERE PRODUCT_ID IS NOT NULL AND LOCATION_ID IS NOT NULL
GROUP BY PRODUCT_ID, LOCATION_ID HAVING count(DISTINCT PERIOD_DT) <= 2)
