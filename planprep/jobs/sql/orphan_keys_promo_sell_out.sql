-- Distinct key combinations of the first table that the second lacks (NULL equals NULL in EXCEPT).
SELECT PROMO_ID, PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, 'in_promo && in_sell_out' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_promo not found in in_sell_out' AS WARNING
FROM (SELECT PROMO_ID, PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID FROM in_promo EXCEPT SELECT PROMO_ID, PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID FROM in_sell_out)
