-- Rows with a value below 0 in a checked column, one row per value, tagged.
SELECT t.*, 'STOCK_QTY' AS INPUT_COLUMN, 'in_stock' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value STOCK_QTY=' || (CASE WHEN t.STOCK_QTY < 0 AND CAST(CAST(CAST(t.STOCK_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.STOCK_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_stock' AS WARNING
FROM in_stock t WHERE t.STOCK_QTY < 0 AND NOT isnan(t.STOCK_QTY)
