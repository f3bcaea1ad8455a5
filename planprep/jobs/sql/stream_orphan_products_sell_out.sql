-- Sell-out product ids absent from the product hierarchy, with rows and first stamp.
SELECT s.PRODUCT_ID, count(*) AS ROW_COUNT, min(s.MODIFIED_DTTM) AS FIRST_MODIFIED_DTTM
FROM in_sell_out s
WHERE s.PRODUCT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM in_product p WHERE p.PRODUCT_ID = s.PRODUCT_ID)
GROUP BY s.PRODUCT_ID
