-- Keys and days with several rows, and how many different ones; adding 0.0 makes both zeros equal.
SELECT 'in_sales' AS INPUT_TABLE, PRODUCT_ID, LOCATION_ID, NULL::BIGINT AS CUSTOMER_ID, NULL::BIGINT AS DISTR_CHANNEL_ID, NULL::BIGINT AS LOCATION_TO_ID, PERIOD_DT AS PERIOD_DT, count(*) AS ROW_COUNT,
       count(DISTINCT {'q': SALES_QTY + 0.0}) AS VERSION_COUNT
FROM in_sales WHERE PERIOD_DT IS NOT NULL GROUP BY PRODUCT_ID, LOCATION_ID, PERIOD_DT HAVING count(*) > 1
UNION ALL
SELECT 'in_stock' AS INPUT_TABLE, PRODUCT_ID, LOCATION_ID, NULL::BIGINT AS CUSTOMER_ID, NULL::BIGINT AS DISTR_CHANNEL_ID, NULL::BIGINT AS LOCATION_TO_ID, PERIOD_START_DT AS PERIOD_DT, count(*) AS ROW_COUNT,
       count(DISTINCT {'q': STOCK_QTY + 0.0}) AS VERSION_COUNT
FROM in_stock WHERE PERIOD_START_DT IS NOT NULL GROUP BY PRODUCT_ID, LOCATION_ID, PERIOD_START_DT HAVING count(*) > 1
UNION ALL
SELECT 'in_sell_out' AS INPUT_TABLE, PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, LOCATION_TO_ID, PERIOD_DT AS PERIOD_DT, count(*) AS ROW_COUNT,
       count(DISTINCT {'ORDER_QTY': ORDER_QTY + 0.0, 'ORDER_AMOUNT': ORDER_AMOUNT + 0.0, 'SHIPMENTS_QTY': SHIPMENTS_QTY + 0.0, 'SHIPMENTS_AMOUNT': SHIPMENTS_AMOUNT + 0.0, 'INVOICE_QTY': INVOICE_QTY + 0.0, 'INVOICE_AMOUNT': INVOICE_AMOUNT + 0.0, 'RETURNS_QTY': RETURNS_QTY + 0.0, 'RETURNS_AMOUNT': RETURNS_AMOUNT + 0.0, 'COST': COST + 0.0, 'PROMO_FLG': PROMO_FLG, 'PROMO_ID': PROMO_ID, 'DELETE_FLG': DELETE_FLG}) AS VERSION_COUNT
FROM in_sell_out WHERE PERIOD_DT IS NOT NULL GROUP BY PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, LOCATION_TO_ID, PERIOD_DT HAVING count(*) > 1
