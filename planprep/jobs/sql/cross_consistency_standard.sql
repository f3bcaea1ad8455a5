-- Orphan dimension ids in every ordered pair of the seven tables.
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
