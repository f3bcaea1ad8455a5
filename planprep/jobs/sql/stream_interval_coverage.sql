-- Distinct sales and stock days that no price or assortment interval of the same ids covers.
SELECT DISTINCT 'in_sales && in_price' AS INPUT_TABLE, f.PRODUCT_ID, f.LOCATION_ID, f.PERIOD_DT AS PERIOD_DT
FROM in_sales f
WHERE f.PERIOD_DT IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM in_price i
    WHERE i.PRODUCT_ID = f.PRODUCT_ID AND i.LOCATION_ID = f.LOCATION_ID
      AND i.PERIOD_START_DT <= f.PERIOD_DT AND (i.PERIOD_END_DT IS NULL OR f.PERIOD_DT <= i.PERIOD_END_DT))
UNION ALL
SELECT DISTINCT 'in_sales && in_assort_matrix' AS INPUT_TABLE, f.PRODUCT_ID, f.LOCATION_ID, f.PERIOD_DT AS PERIOD_DT
FROM in_sales f
WHERE f.PERIOD_DT IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM in_assort_matrix i
    WHERE i.PRODUCT_ID = f.PRODUCT_ID AND i.LOCATION_ID = f.LOCATION_ID
      AND i.START_DT <= f.PERIOD_DT AND (i.END_DT IS NULL OR f.PERIOD_DT <= i.END_DT))
UNION ALL
SELECT DISTINCT 'in_stock && in_price' AS INPUT_TABLE, f.PRODUCT_ID, f.LOCATION_ID, f.PERIOD_START_DT AS PERIOD_DT
FROM in_stock f
WHERE f.PERIOD_START_DT IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM in_price i
    WHERE i.PRODUCT_ID = f.PRODUCT_ID AND i.LOCATION_ID = f.LOCATION_ID
      AND i.PERIOD_START_DT <= f.PERIOD_START_DT AND (i.PERIOD_END_DT IS NULL OR f.PERIOD_START_DT <= i.PERIOD_END_DT))
UNION ALL
SELECT DISTINCT 'in_stock && in_assort_matrix' AS INPUT_TABLE, f.PRODUCT_ID, f.LOCATION_ID, f.PERIOD_START_DT AS PERIOD_DT
FROM in_stock f
WHERE f.PERIOD_START_DT IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM in_assort_matrix i
    WHERE i.PRODUCT_ID = f.PRODUCT_ID AND i.LOCATION_ID = f.LOCATION_ID
      AND i.START_DT <= f.PERIOD_START_DT AND (i.END_DT IS NULL OR f.PERIOD_START_DT <= i.END_DT))
