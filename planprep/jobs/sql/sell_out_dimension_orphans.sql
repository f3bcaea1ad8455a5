-- Sell-out ids absent from their hierarchy, with the rows carrying each.
SELECT 'PRODUCT_ID' AS COLUMN_NAME, f.PRODUCT_ID AS ID, count(*) AS ROW_COUNT
FROM in_sell_out f WHERE f.PRODUCT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM in_product h WHERE h.PRODUCT_ID = f.PRODUCT_ID)
GROUP BY f.PRODUCT_ID
UNION ALL
SELECT 'LOCATION_ID' AS COLUMN_NAME, f.LOCATION_ID AS ID, count(*) AS ROW_COUNT
FROM in_sell_out f WHERE f.LOCATION_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM in_location h WHERE h.LOCATION_ID = f.LOCATION_ID)
GROUP BY f.LOCATION_ID
UNION ALL
SELECT 'LOCATION_TO_ID' AS COLUMN_NAME, f.LOCATION_TO_ID AS ID, count(*) AS ROW_COUNT
FROM in_sell_out f WHERE f.LOCATION_TO_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM in_location h WHERE h.LOCATION_ID = f.LOCATION_TO_ID)
GROUP BY f.LOCATION_TO_ID
UNION ALL
SELECT 'CUSTOMER_ID' AS COLUMN_NAME, f.CUSTOMER_ID AS ID, count(*) AS ROW_COUNT
FROM in_sell_out f WHERE f.CUSTOMER_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM in_customer h WHERE h.CUSTOMER_ID = f.CUSTOMER_ID)
GROUP BY f.CUSTOMER_ID
UNION ALL
SELECT 'DISTR_CHANNEL_ID' AS COLUMN_NAME, f.DISTR_CHANNEL_ID AS ID, count(*) AS ROW_COUNT
FROM in_sell_out f WHERE f.DISTR_CHANNEL_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM in_distr_channel h WHERE h.DISTR_CHANNEL_ID = f.DISTR_CHANNEL_ID)
GROUP BY f.DISTR_CHANNEL_ID
