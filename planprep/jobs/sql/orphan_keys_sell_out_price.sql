-- Distinct key combinations of the first table that the second lacks (NULL equals NULL in EXCEPT).
SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, 'in_sell_out && in_price' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_sell_out not found in in_price' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID FROM in_sell_out EXCEPT SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID FROM in_price)
