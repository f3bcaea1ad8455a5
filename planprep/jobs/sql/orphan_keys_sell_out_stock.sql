-- Distinct key combinations of the first table that the second lacks (NULL equals NULL in EXCEPT).
SELECT PRODUCT_ID, LOCATION_ID, 'in_sell_out && in_stock' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_sell_out not found in in_stock' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID FROM in_sell_out EXCEPT SELECT PRODUCT_ID, LOCATION_ID FROM in_stock)
