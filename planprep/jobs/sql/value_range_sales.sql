-- Rows with a value below 0 in a checked column, one row per value, tagged.
SELECT t.*, 'SALES_QTY' AS INPUT_COLUMN, 'in_sales' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value SALES_QTY=' || (CASE WHEN t.SALES_QTY < 0 AND CAST(CAST(CAST(t.SALES_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.SALES_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sales' AS WARNING
FROM in_sales t WHERE t.SALES_QTY < 0 AND NOT isnan(t.SALES_QTY)
