-- Distinct fact days that no interval of the same product and location covers (open end when NULL).
SELECT DISTINCT f.PRODUCT_ID, f.LOCATION_ID, f.PERIOD_DT AS PERIOD_DT
FROM in_sales f
WHERE f.PERIOD_DT IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM in_assort_matrix i
    WHERE i.PRODUCT_ID = f.PRODUCT_ID AND i.LOCATION_ID = f.LOCATION_ID
      AND i.START_DT <= f.PERIOD_DT AND (i.END_DT IS NULL OR f.PERIOD_DT <= i.END_DT))
