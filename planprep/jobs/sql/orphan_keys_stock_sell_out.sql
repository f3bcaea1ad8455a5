-- Distinct key combinations of the first table that the second lacks (NULL equals NULL in EXCEPT).
SELECT PRODUCT_ID, LOCATION_ID, 'in_stock && in_sell_out' AS INPUT_TABLE, 'cross_consistency' AS WARNING_TYPE,
       'IDs from in_stock not found in in_sell_out' AS WARNING
FROM (SELECT PRODUCT_ID, LOCATION_ID FROM in_stock EXCEPT SELECT PRODUCT_ID, LOCATION_ID FROM in_sell_out)
