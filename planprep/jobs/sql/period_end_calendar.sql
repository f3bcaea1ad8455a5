-- Each forecast boundary date with its period end at every level.
SELECT DT, 'D' AS TIME_LVL, DT AS PERIOD_END FROM (SELECT DISTINCT DT FROM (SELECT PERIOD_DT AS DT FROM agg_hyb_fcst UNION ALL SELECT PERIOD_END_DT FROM agg_hyb_fcst) WHERE DT IS NOT NULL)
UNION ALL
SELECT DT, 'W' AS TIME_LVL, CAST(CAST(DT - CAST(((dayofweek(DT) + 1 - 1) % 7 + 7) % 7 AS INTEGER) AS DATE) + 6 AS DATE) AS PERIOD_END FROM (SELECT DISTINCT DT FROM (SELECT PERIOD_DT AS DT FROM agg_hyb_fcst UNION ALL SELECT PERIOD_END_DT FROM agg_hyb_fcst) WHERE DT IS NOT NULL)
UNION ALL
SELECT DT, 'W.1' AS TIME_LVL, CAST(CAST(DT - CAST(((dayofweek(DT) + 1 - 1) % 7 + 7) % 7 AS INTEGER) AS DATE) + 6 AS DATE) AS PERIOD_END FROM (SELECT DISTINCT DT FROM (SELECT PERIOD_DT AS DT FROM agg_hyb_fcst UNION ALL SELECT PERIOD_END_DT FROM agg_hyb_fcst) WHERE DT IS NOT NULL)
UNION ALL
SELECT DT, 'W.2' AS TIME_LVL, CAST(CAST(DT - CAST(((dayofweek(DT) + 1 - 2) % 7 + 7) % 7 AS INTEGER) AS DATE) + 6 AS DATE) AS PERIOD_END FROM (SELECT DISTINCT DT FROM (SELECT PERIOD_DT AS DT FROM agg_hyb_fcst UNION ALL SELECT PERIOD_END_DT FROM agg_hyb_fcst) WHERE DT IS NOT NULL)
UNION ALL
SELECT DT, 'W.3' AS TIME_LVL, CAST(CAST(DT - CAST(((dayofweek(DT) + 1 - 3) % 7 + 7) % 7 AS INTEGER) AS DATE) + 6 AS DATE) AS PERIOD_END FROM (SELECT DISTINCT DT FROM (SELECT PERIOD_DT AS DT FROM agg_hyb_fcst UNION ALL SELECT PERIOD_END_DT FROM agg_hyb_fcst) WHERE DT IS NOT NULL)
UNION ALL
SELECT DT, 'W.4' AS TIME_LVL, CAST(CAST(DT - CAST(((dayofweek(DT) + 1 - 4) % 7 + 7) % 7 AS INTEGER) AS DATE) + 6 AS DATE) AS PERIOD_END FROM (SELECT DISTINCT DT FROM (SELECT PERIOD_DT AS DT FROM agg_hyb_fcst UNION ALL SELECT PERIOD_END_DT FROM agg_hyb_fcst) WHERE DT IS NOT NULL)
UNION ALL
SELECT DT, 'W.5' AS TIME_LVL, CAST(CAST(DT - CAST(((dayofweek(DT) + 1 - 5) % 7 + 7) % 7 AS INTEGER) AS DATE) + 6 AS DATE) AS PERIOD_END FROM (SELECT DISTINCT DT FROM (SELECT PERIOD_DT AS DT FROM agg_hyb_fcst UNION ALL SELECT PERIOD_END_DT FROM agg_hyb_fcst) WHERE DT IS NOT NULL)
UNION ALL
SELECT DT, 'W.6' AS TIME_LVL, CAST(CAST(DT - CAST(((dayofweek(DT) + 1 - 6) % 7 + 7) % 7 AS INTEGER) AS DATE) + 6 AS DATE) AS PERIOD_END FROM (SELECT DISTINCT DT FROM (SELECT PERIOD_DT AS DT FROM agg_hyb_fcst UNION ALL SELECT PERIOD_END_DT FROM agg_hyb_fcst) WHERE DT IS NOT NULL)
UNION ALL
SELECT DT, 'W.7' AS TIME_LVL, CAST(CAST(DT - CAST(((dayofweek(DT) + 1 - 7) % 7 + 7) % 7 AS INTEGER) AS DATE) + 6 AS DATE) AS PERIOD_END FROM (SELECT DISTINCT DT FROM (SELECT PERIOD_DT AS DT FROM agg_hyb_fcst UNION ALL SELECT PERIOD_END_DT FROM agg_hyb_fcst) WHERE DT IS NOT NULL)
UNION ALL
SELECT DT, 'M' AS TIME_LVL, CAST(last_day(DT) AS DATE) AS PERIOD_END FROM (SELECT DISTINCT DT FROM (SELECT PERIOD_DT AS DT FROM agg_hyb_fcst UNION ALL SELECT PERIOD_END_DT FROM agg_hyb_fcst) WHERE DT IS NOT NULL)
