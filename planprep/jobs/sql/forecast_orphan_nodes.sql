-- Forecast node ids absent from their hierarchy column, with the rows carrying each.
SELECT 'PRODUCT_LVL_ID6' AS COLUMN_NAME, f.PRODUCT_LVL_ID6 AS NODE_ID, count(*) AS ROW_COUNT
FROM agg_hyb_fcst f WHERE f.PRODUCT_LVL_ID6 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM in_product h WHERE h.PRODUCT_LVL_ID6 = f.PRODUCT_LVL_ID6)
GROUP BY f.PRODUCT_LVL_ID6
UNION ALL
SELECT 'LOCATION_LVL_ID6' AS COLUMN_NAME, f.LOCATION_LVL_ID6 AS NODE_ID, count(*) AS ROW_COUNT
FROM agg_hyb_fcst f WHERE f.LOCATION_LVL_ID6 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM in_location h WHERE h.LOCATION_ID = f.LOCATION_LVL_ID6)
GROUP BY f.LOCATION_LVL_ID6
UNION ALL
SELECT 'CUSTOMER_LVL_ID4' AS COLUMN_NAME, f.CUSTOMER_LVL_ID4 AS NODE_ID, count(*) AS ROW_COUNT
FROM agg_hyb_fcst f WHERE f.CUSTOMER_LVL_ID4 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM in_customer h WHERE h.CUSTOMER_LVL_ID4 = f.CUSTOMER_LVL_ID4)
GROUP BY f.CUSTOMER_LVL_ID4
UNION ALL
SELECT 'DISTR_CHANNEL_LVL_ID2' AS COLUMN_NAME, f.DISTR_CHANNEL_LVL_ID2 AS NODE_ID, count(*) AS ROW_COUNT
FROM agg_hyb_fcst f WHERE f.DISTR_CHANNEL_LVL_ID2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM in_distr_channel h WHERE h.DISTR_CHANNEL_ID = f.DISTR_CHANNEL_LVL_ID2)
GROUP BY f.DISTR_CHANNEL_LVL_ID2
