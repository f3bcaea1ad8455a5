-- Demo suite: negative prices and promo prices, orphan keys across sell-out,
-- price and stock; the time pairs share no date column and add nothing.
WITH vr_price AS (
SELECT t.*, 'PRICE' AS INPUT_COLUMN, 'in_price' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value PRICE=' || (CASE WHEN t.PRICE < 0 AND CAST(CAST(CAST(t.PRICE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.PRICE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_price' AS WARNING
FROM in_price t WHERE t.PRICE < 0 AND NOT isnan(t.PRICE)
), vr_promo AS (
SELECT t.*, 'PROMO_PRICE' AS INPUT_COLUMN, 'in_promo' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value PROMO_PRICE=' || (CASE WHEN t.PROMO_PRICE < 0 AND CAST(CAST(CAST(t.PROMO_PRICE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.PROMO_PRICE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_promo' AS WARNING
FROM in_promo t WHERE t.PROMO_PRICE < 0 AND NOT isnan(t.PROMO_PRICE)
), cross_demo AS (
SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, 'in_sell_out && in_price' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_sell_out not found in in_price' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID FROM in_sell_out EXCEPT SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID FROM in_price)
UNION ALL
SELECT PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_sell_out && in_stock' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_sell_out not found in in_stock' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID FROM in_sell_out EXCEPT SELECT PRODUCT_ID, LOCATION_ID FROM in_stock)
UNION ALL
SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, 'in_price && in_sell_out' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_price not found in in_sell_out' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID FROM in_price EXCEPT SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID FROM in_sell_out)
UNION ALL
SELECT PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_price && in_stock' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_price not found in in_stock' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID FROM in_price EXCEPT SELECT PRODUCT_ID, LOCATION_ID FROM in_stock)
UNION ALL
SELECT PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_stock && in_sell_out' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_stock not found in in_sell_out' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID FROM in_stock EXCEPT SELECT PRODUCT_ID, LOCATION_ID FROM in_sell_out)
UNION ALL
SELECT PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_stock && in_price' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_stock not found in in_price' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID FROM in_stock EXCEPT SELECT PRODUCT_ID, LOCATION_ID FROM in_price)
), demo AS (
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(CUSTOMER_ID AS BIGINT) AS CUSTOMER_LVL_ID, CAST(DISTR_CHANNEL_ID AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(NULL AS DATE) AS PERIOD_DT, INPUT_COLUMN AS INPUT_COLUMN, INPUT_TABLE, CAST(INPUT_VALUE AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM vr_price
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(CUSTOMER_ID AS BIGINT) AS CUSTOMER_LVL_ID, CAST(DISTR_CHANNEL_ID AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(NULL AS DATE) AS PERIOD_DT, INPUT_COLUMN AS INPUT_COLUMN, INPUT_TABLE, CAST(INPUT_VALUE AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM vr_promo
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(CUSTOMER_ID AS BIGINT) AS CUSTOMER_LVL_ID, CAST(DISTR_CHANNEL_ID AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(NULL AS DATE) AS PERIOD_DT, CAST(NULL AS VARCHAR) AS INPUT_COLUMN, INPUT_TABLE, CAST(NULL AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM cross_demo
)
SELECT * FROM demo
