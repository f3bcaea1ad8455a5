-- Distinct fact days that no interval of the same product and location covers (open end when NULL).
SELECT DISTINCT f.PRODUCT_ID, f.LOCATION_ID, f.PERIOD_START_DT AS PERIOD_DT
FROM in_stock f
WHERE f.PERIOD_START_DT IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM in_price i
    WHERE i.PRODUCT_ID = f.PRODUCT_ID AND i.LOCATION_ID = f.LOCATION_ID
      AND i.PERIOD_START_DT <= f.PERIOD_START_DT AND (i.PERIOD_END_DT IS NULL OR f.PERIOD_START_DT <= i.PERIOD_END_DT))
