-- Rows with a value below 0 in a checked column, one row per value, tagged.
SELECT t.*, 'PROMO_PRICE' AS INPUT_COLUMN, 'in_promo' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value PROMO_PRICE=' || (CASE WHEN t.PROMO_PRICE < 0 AND CAST(CAST(CAST(t.PROMO_PRICE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.PROMO_PRICE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_promo' AS WARNING
FROM in_promo t WHERE t.PROMO_PRICE < 0 AND NOT isnan(t.PROMO_PRICE)
