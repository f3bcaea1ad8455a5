-- Rows with a value below 0 in a checked column, one row per value, tagged.
SELECT t.*, 'VF_FORECAST_VALUE' AS INPUT_COLUMN, 'agg_hyb_fcst' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value VF_FORECAST_VALUE=' || (CASE WHEN t.VF_FORECAST_VALUE < 0 AND CAST(CAST(CAST(t.VF_FORECAST_VALUE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.VF_FORECAST_VALUE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in agg_hyb_fcst' AS WARNING
FROM agg_hyb_fcst t WHERE t.VF_FORECAST_VALUE < 0 AND NOT isnan(t.VF_FORECAST_VALUE)
UNION ALL
SELECT t.*, 'ML_FORECAST_VALUE' AS INPUT_COLUMN, 'agg_hyb_fcst' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value ML_FORECAST_VALUE=' || (CASE WHEN t.ML_FORECAST_VALUE < 0 AND CAST(CAST(CAST(t.ML_FORECAST_VALUE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.ML_FORECAST_VALUE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in agg_hyb_fcst' AS WARNING
FROM agg_hyb_fcst t WHERE t.ML_FORECAST_VALUE < 0 AND NOT isnan(t.ML_FORECAST_VALUE)
UNION ALL
SELECT t.*, 'HYBRID_FORECAST_VALUE' AS INPUT_COLUMN, 'agg_hyb_fcst' AS INPUT_TABLE, CAST(0 AS DOUBLE) AS INPUT_VALUE,
       'val_range' AS WARNING_TYPE,
       'Value HYBRID_FORECAST_VALUE=' || (CASE WHEN t.HYBRID_FORECAST_VALUE < 0 AND CAST(CAST(CAST(t.HYBRID_FORECAST_VALUE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) = 0 THEN '-' ELSE '' END || CAST(CAST(CAST(CAST(t.HYBRID_FORECAST_VALUE AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(38,2)) AS VARCHAR)) || ' is below threshold 0 in agg_hyb_fcst' AS WARNING
FROM agg_hyb_fcst t WHERE t.HYBRID_FORECAST_VALUE < 0 AND NOT isnan(t.HYBRID_FORECAST_VALUE)
