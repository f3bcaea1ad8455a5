-- The full check set: negatives in five existing tables (sell-in is absent),
-- dimension ids across seven tables, sales/stock day gaps and uncovered days.
WITH vr0 AS (
SELECT t.*, 'PRICE' AS INPUT_COLUMN, 'in_price' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value PRICE=' || (CASE WHEN t.PRICE < 0 AND CAST(CAST(CAST(t.PRICE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.PRICE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_price' AS WARNING
FROM in_price t WHERE t.PRICE < 0 AND NOT isnan(t.PRICE)
),
vr1 AS (
SELECT t.*, 'PROMO_PRICE' AS INPUT_COLUMN, 'in_promo' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value PROMO_PRICE=' || (CASE WHEN t.PROMO_PRICE < 0 AND CAST(CAST(CAST(t.PROMO_PRICE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.PROMO_PRICE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_promo' AS WARNING
FROM in_promo t WHERE t.PROMO_PRICE < 0 AND NOT isnan(t.PROMO_PRICE)
),
vr2 AS (
SELECT t.*, 'SALES_QTY' AS INPUT_COLUMN, 'in_sales' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value SALES_QTY=' || (CASE WHEN t.SALES_QTY < 0 AND CAST(CAST(CAST(t.SALES_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.SALES_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sales' AS WARNING
FROM in_sales t WHERE t.SALES_QTY < 0 AND NOT isnan(t.SALES_QTY)
),
vr3 AS (
SELECT t.*, 'ORDER_QTY' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value ORDER_QTY=' || (CASE WHEN t.ORDER_QTY < 0 AND CAST(CAST(CAST(t.ORDER_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.ORDER_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.ORDER_QTY < 0 AND NOT isnan(t.ORDER_QTY)
UNION ALL
SELECT t.*, 'ORDER_AMOUNT' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value ORDER_AMOUNT=' || (CASE WHEN t.ORDER_AMOUNT < 0 AND CAST(CAST(CAST(t.ORDER_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.ORDER_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.ORDER_AMOUNT < 0 AND NOT isnan(t.ORDER_AMOUNT)
UNION ALL
SELECT t.*, 'SHIPMENTS_QTY' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value SHIPMENTS_QTY=' || (CASE WHEN t.SHIPMENTS_QTY < 0 AND CAST(CAST(CAST(t.SHIPMENTS_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.SHIPMENTS_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.SHIPMENTS_QTY < 0 AND NOT isnan(t.SHIPMENTS_QTY)
UNION ALL
SELECT t.*, 'SHIPMENTS_AMOUNT' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value SHIPMENTS_AMOUNT=' || (CASE WHEN t.SHIPMENTS_AMOUNT < 0 AND CAST(CAST(CAST(t.SHIPMENTS_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.SHIPMENTS_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.SHIPMENTS_AMOUNT < 0 AND NOT isnan(t.SHIPMENTS_AMOUNT)
UNION ALL
SELECT t.*, 'INVOICE_QTY' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value INVOICE_QTY=' || (CASE WHEN t.INVOICE_QTY < 0 AND CAST(CAST(CAST(t.INVOICE_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.INVOICE_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.INVOICE_QTY < 0 AND NOT isnan(t.INVOICE_QTY)
UNION ALL
SELECT t.*, 'INVOICE_AMOUNT' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value INVOICE_AMOUNT=' || (CASE WHEN t.INVOICE_AMOUNT < 0 AND CAST(CAST(CAST(t.INVOICE_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.INVOICE_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.INVOICE_AMOUNT < 0 AND NOT isnan(t.INVOICE_AMOUNT)
UNION ALL
SELECT t.*, 'RETURNS_QTY' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value RETURNS_QTY=' || (CASE WHEN t.RETURNS_QTY < 0 AND CAST(CAST(CAST(t.RETURNS_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.RETURNS_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.RETURNS_QTY < 0 AND NOT isnan(t.RETURNS_QTY)
UNION ALL
SELECT t.*, 'RETURNS_AMOUNT' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value RETURNS_AMOUNT=' || (CASE WHEN t.RETURNS_AMOUNT < 0 AND CAST(CAST(CAST(t.RETURNS_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.RETURNS_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.RETURNS_AMOUNT < 0 AND NOT isnan(t.RETURNS_AMOUNT)
),
vr4 AS (
SELECT t.*, 'STOCK_QTY' AS INPUT_COLUMN, 'in_stock' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value STOCK_QTY=' || (CASE WHEN t.STOCK_QTY < 0 AND CAST(CAST(CAST(t.STOCK_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.STOCK_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_stock' AS WARNING
FROM in_stock t WHERE t.STOCK_QTY < 0 AND NOT isnan(t.STOCK_QTY)
),
cross_std AS (
SELECT PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_sales && in_stock' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_sales not found in in_stock' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID FROM in_sales EXCEPT SELECT PRODUCT_ID, LOCATION_ID FROM in_stock)
UNION ALL
SELECT PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_sales && in_price' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_sales not found in in_price' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID FROM in_sales EXCEPT SELECT PRODUCT_ID, LOCATION_ID FROM in_price)
UNION ALL
SELECT PRODUCT_ID, CAST(NULL AS BIGINT) AS LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_sales && in_product' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_sales not found in in_product' AS WARNING
FROM (SELECT PRODUCT_ID FROM in_sales EXCEPT SELECT PRODUCT_ID FROM in_product)
UNION ALL
SELECT CAST(NULL AS BIGINT) AS PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_sales && in_location' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_sales not found in in_location' AS WARNING
FROM (SELECT LOCATION_ID FROM in_sales EXCEPT SELECT LOCATION_ID FROM in_location)
UNION ALL
SELECT PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_stock && in_sales' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_stock not found in in_sales' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID FROM in_stock EXCEPT SELECT PRODUCT_ID, LOCATION_ID FROM in_sales)
UNION ALL
SELECT PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_stock && in_price' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_stock not found in in_price' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID FROM in_stock EXCEPT SELECT PRODUCT_ID, LOCATION_ID FROM in_price)
UNION ALL
SELECT PRODUCT_ID, CAST(NULL AS BIGINT) AS LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_stock && in_product' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_stock not found in in_product' AS WARNING
FROM (SELECT PRODUCT_ID FROM in_stock EXCEPT SELECT PRODUCT_ID FROM in_product)
UNION ALL
SELECT CAST(NULL AS BIGINT) AS PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_stock && in_location' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_stock not found in in_location' AS WARNING
FROM (SELECT LOCATION_ID FROM in_stock EXCEPT SELECT LOCATION_ID FROM in_location)
UNION ALL
SELECT PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_price && in_sales' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_price not found in in_sales' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID FROM in_price EXCEPT SELECT PRODUCT_ID, LOCATION_ID FROM in_sales)
UNION ALL
SELECT PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_price && in_stock' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_price not found in in_stock' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID FROM in_price EXCEPT SELECT PRODUCT_ID, LOCATION_ID FROM in_stock)
UNION ALL
SELECT PRODUCT_ID, CAST(NULL AS BIGINT) AS LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_price && in_product' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_price not found in in_product' AS WARNING
FROM (SELECT PRODUCT_ID FROM in_price EXCEPT SELECT PRODUCT_ID FROM in_product)
UNION ALL
SELECT CAST(NULL AS BIGINT) AS PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_price && in_location' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_price not found in in_location' AS WARNING
FROM (SELECT LOCATION_ID FROM in_price EXCEPT SELECT LOCATION_ID FROM in_location)
UNION ALL
SELECT CAST(NULL AS BIGINT) AS PRODUCT_ID, CAST(NULL AS BIGINT) AS LOCATION_ID, CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_price && in_customer' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_price not found in in_customer' AS WARNING
FROM (SELECT CUSTOMER_ID FROM in_price EXCEPT SELECT CUSTOMER_ID FROM in_customer)
UNION ALL
SELECT CAST(NULL AS BIGINT) AS PRODUCT_ID, CAST(NULL AS BIGINT) AS LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, DISTR_CHANNEL_ID, 'in_price && in_distr_channel' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_price not found in in_distr_channel' AS WARNING
FROM (SELECT DISTR_CHANNEL_ID FROM in_price EXCEPT SELECT DISTR_CHANNEL_ID FROM in_distr_channel)
UNION ALL
SELECT PRODUCT_ID, CAST(NULL AS BIGINT) AS LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_product && in_sales' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_product not found in in_sales' AS WARNING
FROM (SELECT PRODUCT_ID FROM in_product EXCEPT SELECT PRODUCT_ID FROM in_sales)
UNION ALL
SELECT PRODUCT_ID, CAST(NULL AS BIGINT) AS LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_product && in_stock' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_product not found in in_stock' AS WARNING
FROM (SELECT PRODUCT_ID FROM in_product EXCEPT SELECT PRODUCT_ID FROM in_stock)
UNION ALL
SELECT PRODUCT_ID, CAST(NULL AS BIGINT) AS LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_product && in_price' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_product not found in in_price' AS WARNING
FROM (SELECT PRODUCT_ID FROM in_product EXCEPT SELECT PRODUCT_ID FROM in_price)
UNION ALL
SELECT CAST(NULL AS BIGINT) AS PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_location && in_sales' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_location not found in in_sales' AS WARNING
FROM (SELECT LOCATION_ID FROM in_location EXCEPT SELECT LOCATION_ID FROM in_sales)
UNION ALL
SELECT CAST(NULL AS BIGINT) AS PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_location && in_stock' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_location not found in in_stock' AS WARNING
FROM (SELECT LOCATION_ID FROM in_location EXCEPT SELECT LOCATION_ID FROM in_stock)
UNION ALL
SELECT CAST(NULL AS BIGINT) AS PRODUCT_ID, LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_location && in_price' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_location not found in in_price' AS WARNING
FROM (SELECT LOCATION_ID FROM in_location EXCEPT SELECT LOCATION_ID FROM in_price)
UNION ALL
SELECT CAST(NULL AS BIGINT) AS PRODUCT_ID, CAST(NULL AS BIGINT) AS LOCATION_ID, CUSTOMER_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_ID, 'in_customer && in_price' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_customer not found in in_price' AS WARNING
FROM (SELECT CUSTOMER_ID FROM in_customer EXCEPT SELECT CUSTOMER_ID FROM in_price)
UNION ALL
SELECT CAST(NULL AS BIGINT) AS PRODUCT_ID, CAST(NULL AS BIGINT) AS LOCATION_ID, CAST(NULL AS BIGINT) AS CUSTOMER_ID, DISTR_CHANNEL_ID, 'in_distr_channel && in_price' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_distr_channel not found in in_price' AS WARNING
FROM (SELECT DISTR_CHANNEL_ID FROM in_distr_channel EXCEPT SELECT DISTR_CHANNEL_ID FROM in_price)
),
tg0 AS (
SELECT *, 'in_sales && in_stock' AS INPUT_TABLE, 'time_cross_consistency' AS WARNING_TYPE, 'Dates from in_sales missing in in_stock' AS WARNING FROM (SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sales EXCEPT SELECT PRODUCT_ID, LOCATION_ID, PERIOD_START_DT AS PERIOD_DT FROM in_stock)
),
tg1 AS (
SELECT *, 'in_stock && in_sales' AS INPUT_TABLE, 'time_cross_consistency' AS WARNING_TYPE, 'Dates from in_stock missing in in_sales' AS WARNING FROM (SELECT PRODUCT_ID, LOCATION_ID, PERIOD_START_DT AS PERIOD_DT FROM in_stock EXCEPT SELECT PRODUCT_ID, LOCATION_ID, PERIOD_DT AS PERIOD_DT FROM in_sales)
),
cv0 AS (
SELECT *, 'in_sales && in_price' AS INPUT_TABLE, 'time_cross_consistency' AS WARNING_TYPE, 'Dates from in_sales not covered by in_price' AS WARNING FROM (SELECT DISTINCT f.PRODUCT_ID, f.LOCATION_ID, f.PERIOD_DT AS PERIOD_DT
FROM in_sales f
WHERE f.PERIOD_DT IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM in_price i
    WHERE i.PRODUCT_ID = f.PRODUCT_ID AND i.LOCATION_ID = f.LOCATION_ID
      AND i.PERIOD_START_DT <= f.PERIOD_DT AND (i.PERIOD_END_DT IS NULL OR f.PERIOD_DT <= i.PERIOD_END_DT)))
),
cv1 AS (
SELECT *, 'in_stock && in_price' AS INPUT_TABLE, 'time_cross_consistency' AS WARNING_TYPE, 'Dates from in_stock not covered by in_price' AS WARNING FROM (SELECT DISTINCT f.PRODUCT_ID, f.LOCATION_ID, f.PERIOD_START_DT AS PERIOD_DT
FROM in_stock f
WHERE f.PERIOD_START_DT IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM in_price i
    WHERE i.PRODUCT_ID = f.PRODUCT_ID AND i.LOCATION_ID = f.LOCATION_ID
      AND i.PERIOD_START_DT <= f.PERIOD_START_DT AND (i.PERIOD_END_DT IS NULL OR f.PERIOD_START_DT <= i.PERIOD_END_DT)))
),
cv2 AS (
SELECT *, 'in_sales && in_assort_matrix' AS INPUT_TABLE, 'time_cross_consistency' AS WARNING_TYPE, 'Dates from in_sales not covered by in_assort_matrix' AS WARNING FROM (SELECT DISTINCT f.PRODUCT_ID, f.LOCATION_ID, f.PERIOD_DT AS PERIOD_DT
FROM in_sales f
WHERE f.PERIOD_DT IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM in_assort_matrix i
    WHERE i.PRODUCT_ID = f.PRODUCT_ID AND i.LOCATION_ID = f.LOCATION_ID
      AND i.START_DT <= f.PERIOD_DT AND (i.END_DT IS NULL OR f.PERIOD_DT <= i.END_DT)))
),
cv3 AS (
SELECT *, 'in_stock && in_assort_matrix' AS INPUT_TABLE, 'time_cross_consistency' AS WARNING_TYPE, 'Dates from in_stock not covered by in_assort_matrix' AS WARNING FROM (SELECT DISTINCT f.PRODUCT_ID, f.LOCATION_ID, f.PERIOD_START_DT AS PERIOD_DT
FROM in_stock f
WHERE f.PERIOD_START_DT IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM in_assort_matrix i
    WHERE i.PRODUCT_ID = f.PRODUCT_ID AND i.LOCATION_ID = f.LOCATION_ID
      AND i.START_DT <= f.PERIOD_START_DT AND (i.END_DT IS NULL OR f.PERIOD_START_DT <= i.END_DT)))
)
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(CUSTOMER_ID AS BIGINT) AS CUSTOMER_LVL_ID, CAST(DISTR_CHANNEL_ID AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(NULL AS DATE) AS PERIOD_DT, INPUT_COLUMN AS INPUT_COLUMN, INPUT_TABLE, CAST(INPUT_VALUE AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM vr0
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(CUSTOMER_ID AS BIGINT) AS CUSTOMER_LVL_ID, CAST(DISTR_CHANNEL_ID AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(NULL AS DATE) AS PERIOD_DT, INPUT_COLUMN AS INPUT_COLUMN, INPUT_TABLE, CAST(INPUT_VALUE AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM vr1
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(NULL AS BIGINT) AS CUSTOMER_LVL_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(PERIOD_DT AS DATE) AS PERIOD_DT, INPUT_COLUMN AS INPUT_COLUMN, INPUT_TABLE, CAST(INPUT_VALUE AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM vr2
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(CUSTOMER_ID AS BIGINT) AS CUSTOMER_LVL_ID, CAST(DISTR_CHANNEL_ID AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(PERIOD_DT AS DATE) AS PERIOD_DT, INPUT_COLUMN AS INPUT_COLUMN, INPUT_TABLE, CAST(INPUT_VALUE AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM vr3
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(NULL AS BIGINT) AS CUSTOMER_LVL_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(NULL AS DATE) AS PERIOD_DT, INPUT_COLUMN AS INPUT_COLUMN, INPUT_TABLE, CAST(INPUT_VALUE AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM vr4
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(CUSTOMER_ID AS BIGINT) AS CUSTOMER_LVL_ID, CAST(DISTR_CHANNEL_ID AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(NULL AS DATE) AS PERIOD_DT, CAST(NULL AS VARCHAR) AS INPUT_COLUMN, INPUT_TABLE, CAST(NULL AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM cross_std
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(NULL AS BIGINT) AS CUSTOMER_LVL_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(PERIOD_DT AS DATE) AS PERIOD_DT, CAST(NULL AS VARCHAR) AS INPUT_COLUMN, INPUT_TABLE, CAST(NULL AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM tg0
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(NULL AS BIGINT) AS CUSTOMER_LVL_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(PERIOD_DT AS DATE) AS PERIOD_DT, CAST(NULL AS VARCHAR) AS INPUT_COLUMN, INPUT_TABLE, CAST(NULL AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM tg1
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(NULL AS BIGINT) AS CUSTOMER_LVL_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(PERIOD_DT AS DATE) AS PERIOD_DT, CAST(NULL AS VARCHAR) AS INPUT_COLUMN, INPUT_TABLE, CAST(NULL AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM cv0
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(NULL AS BIGINT) AS CUSTOMER_LVL_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(PERIOD_DT AS DATE) AS PERIOD_DT, CAST(NULL AS VARCHAR) AS INPUT_COLUMN, INPUT_TABLE, CAST(NULL AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM cv1
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(NULL AS BIGINT) AS CUSTOMER_LVL_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(PERIOD_DT AS DATE) AS PERIOD_DT, CAST(NULL AS VARCHAR) AS INPUT_COLUMN, INPUT_TABLE, CAST(NULL AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM cv2
UNION ALL
SELECT CAST(PRODUCT_ID AS BIGINT) AS PRODUCT_LVL_ID, CAST(LOCATION_ID AS BIGINT) AS LOCATION_LVL_ID, CAST(NULL AS BIGINT) AS CUSTOMER_LVL_ID, CAST(NULL AS BIGINT) AS DISTR_CHANNEL_LVL_ID,
       CAST(8 AS INTEGER) AS PRODUCT_LVL, CAST(6 AS INTEGER) AS LOCATION_LVL, CAST(6 AS INTEGER) AS CUSTOMER_LVL, CAST(2 AS INTEGER) AS DISTR_CHANNEL_LVL,
       CAST(PERIOD_DT AS DATE) AS PERIOD_DT, CAST(NULL AS VARCHAR) AS INPUT_COLUMN, INPUT_TABLE, CAST(NULL AS DOUBLE) AS INPUT_VALUE, WARNING_TYPE, WARNING
FROM cv3
