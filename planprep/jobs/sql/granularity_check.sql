-- Per level, rows whose bounds are null or fall in different periods.
SELECT 'D' AS TIME_LVL, n AS ROWS_NOT_FITTING, n = 0 AS FITS FROM (SELECT count(*) FILTER (WHERE NOT coalesce(PERIOD_DT = PERIOD_END_DT, FALSE)) AS n FROM agg_hyb_fcst)
UNION ALL
SELECT 'W' AS TIME_LVL, n AS ROWS_NOT_FITTING, n = 0 AS FITS FROM (SELECT count(*) FILTER (WHERE NOT coalesce(CAST(PERIOD_DT - CAST(((dayofweek(PERIOD_DT) + 1 - 1) % 7 + 7) % 7 AS INTEGER) AS DATE) = CAST(PERIOD_END_DT - CAST(((dayofweek(PERIOD_END_DT) + 1 - 1) % 7 + 7) % 7 AS INTEGER) AS DATE), FALSE)) AS n FROM agg_hyb_fcst)
UNION ALL
SELECT 'W.2' AS TIME_LVL, n AS ROWS_NOT_FITTING, n = 0 AS FITS FROM (SELECT count(*) FILTER (WHERE NOT coalesce(CAST(PERIOD_DT - CAST(((dayofweek(PERIOD_DT) + 1 - 2) % 7 + 7) % 7 AS INTEGER) AS DATE) = CAST(PERIOD_END_DT - CAST(((dayofweek(PERIOD_END_DT) + 1 - 2) % 7 + 7) % 7 AS INTEGER) AS DATE), FALSE)) AS n FROM agg_hyb_fcst)
UNION ALL
SELECT 'M' AS TIME_LVL, n AS ROWS_NOT_FITTING, n = 0 AS FITS FROM (SELECT count(*) FILTER (WHERE NOT coalesce(CAST(date_trunc('month', PERIOD_DT) AS DATE) = CAST(date_trunc('month', PERIOD_END_DT) AS DATE), FALSE)) AS n FROM agg_hyb_fcst)
