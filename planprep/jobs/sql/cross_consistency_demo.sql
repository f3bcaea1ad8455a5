-- Orphan keys in every ordered pair of sell-out, price and stock.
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
