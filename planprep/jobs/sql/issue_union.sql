-- Negative prices and sell-out keys missing from price, appended by column name.
(SELECT t.*, 'PRICE' AS INPUT_COLUMN, 'in_price' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value PRICE=' || (CASE WHEN t.PRICE < 0 AND CAST(CAST(CAST(t.PRICE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.PRICE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_price' AS WARNING
FROM in_price t WHERE t.PRICE < 0 AND NOT isnan(t.PRICE))
UNION ALL BY NAME
(SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, 'in_sell_out && in_price' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_sell_out not found in in_price' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID FROM in_sell_out EXCEPT SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID FROM in_price))
