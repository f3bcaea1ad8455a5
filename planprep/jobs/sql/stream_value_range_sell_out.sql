-- Rows with a value below 0 in a checked column, one row per value, tagged.
SELECT t.*, 'ORDER_QTY' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value ORDER_QTY=' || (CASE WHEN t.ORDER_QTY < 0 AND CAST(CAST(CAST(t.ORDER_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.ORDER_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.ORDER_QTY < 0 AND NOT isnan(t.ORDER_QTY)
UNION ALL
SELECT t.*, 'ORDER_AMOUNT' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value ORDER_AMOUNT=' || (CASE WHEN t.ORDER_AMOUNT < 0 AND CAST(CAST(CAST(t.ORDER_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.ORDER_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.ORDER_AMOUNT < 0 AND NOT isnan(t.ORDER_AMOUNT)
UNION ALL
SELECT t.*, 'SHIPMENTS_QTY' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value SHIPMENTS_QTY=' || (CASE WHEN t.SHIPMENTS_QTY < 0 AND CAST(CAST(CAST(t.SHIPMENTS_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.SHIPMENTS_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.SHIPMENTS_QTY < 0 AND NOT isnan(t.SHIPMENTS_QTY)
UNION ALL
SELECT t.*, 'SHIPMENTS_AMOUNT' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value SHIPMENTS_AMOUNT=' || (CASE WHEN t.SHIPMENTS_AMOUNT < 0 AND CAST(CAST(CAST(t.SHIPMENTS_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.SHIPMENTS_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.SHIPMENTS_AMOUNT < 0 AND NOT isnan(t.SHIPMENTS_AMOUNT)
UNION ALL
SELECT t.*, 'INVOICE_QTY' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value INVOICE_QTY=' || (CASE WHEN t.INVOICE_QTY < 0 AND CAST(CAST(CAST(t.INVOICE_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.INVOICE_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.INVOICE_QTY < 0 AND NOT isnan(t.INVOICE_QTY)
UNION ALL
SELECT t.*, 'INVOICE_AMOUNT' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value INVOICE_AMOUNT=' || (CASE WHEN t.INVOICE_AMOUNT < 0 AND CAST(CAST(CAST(t.INVOICE_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.INVOICE_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.INVOICE_AMOUNT < 0 AND NOT isnan(t.INVOICE_AMOUNT)
UNION ALL
SELECT t.*, 'RETURNS_QTY' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value RETURNS_QTY=' || (CASE WHEN t.RETURNS_QTY < 0 AND CAST(CAST(CAST(t.RETURNS_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.RETURNS_QTY AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.RETURNS_QTY < 0 AND NOT isnan(t.RETURNS_QTY)
UNION ALL
SELECT t.*, 'RETURNS_AMOUNT' AS INPUT_COLUMN, 'in_sell_out' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value RETURNS_AMOUNT=' || (CASE WHEN t.RETURNS_AMOUNT < 0 AND CAST(CAST(CAST(t.RETURNS_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.RETURNS_AMOUNT AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in in_sell_out' AS WARNING
FROM in_sell_out t WHERE t.RETURNS_AMOUNT < 0 AND NOT isnan(t.RETURNS_AMOUNT)
