-- One-row profile of the Monday-week split.
WITH split AS (SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CUSTOMER_LVL_ID4, DISTR_CHANNEL_LVL_ID2, OUT_PERIOD_DT AS PERIOD_DT, OUT_PERIOD_END_DT AS PERIOD_END_DT, SEGMENT_NAME, DEMAND_TYPE, ASSORTMENT_TYPE, CASE WHEN (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) = (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) THEN VF_FORECAST_VALUE ELSE VF_FORECAST_VALUE * (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) / (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) END AS VF_FORECAST_VALUE, CASE WHEN (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) = (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) THEN ML_FORECAST_VALUE ELSE ML_FORECAST_VALUE * (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) / (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) END AS ML_FORECAST_VALUE, CASE WHEN (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) = (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) THEN HYBRID_FORECAST_VALUE ELSE HYBRID_FORECAST_VALUE * (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) / (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) END AS HYBRID_FORECAST_VALUE FROM (
SELECT v.*, greatest(v.PERIOD_DT, CAST(s.b AS DATE)) AS OUT_PERIOD_DT,
       least(v.PERIOD_END_DT, CAST(CAST(s.b AS DATE) + 6 AS DATE)) AS OUT_PERIOD_END_DT
FROM agg_hyb_fcst v,
     LATERAL (SELECT unnest(generate_series(CAST(CAST(v.PERIOD_DT - CAST(((dayofweek(v.PERIOD_DT) + 1 - 2) % 7 + 7) % 7 AS INTEGER) AS DATE) AS TIMESTAMP),
                                            CAST(v.PERIOD_END_DT AS TIMESTAMP), INTERVAL 7 DAY)) AS b) s
WHERE v.PERIOD_DT IS NOT NULL AND v.PERIOD_END_DT IS NOT NULL AND v.PERIOD_DT <= v.PERIOD_END_DT
) p),
i AS (SELECT count(*) AS ROWS_IN, count(*) FILTER (WHERE NOT coalesce(PERIOD_DT <= PERIOD_END_DT, FALSE)) AS ROWS_REJECTED FROM agg_hyb_fcst),
o AS (SELECT count(*) AS ROWS_OUT, min(PERIOD_DT) AS MIN_PERIOD_DT, max(PERIOD_END_DT) AS MAX_PERIOD_END_DT,
             coalesce(bool_and(PERIOD_DT <= PERIOD_END_DT), TRUE) AS ALL_ORDERED FROM split)
SELECT TRUE AS SCHEMA_OK, ROWS_IN, ROWS_REJECTED, ROWS_OUT,
       CASE WHEN ROWS_IN - ROWS_REJECTED = 0 THEN NULL ELSE CAST(ROWS_OUT AS DOUBLE) / (ROWS_IN - ROWS_REJECTED) END AS EXPANSION,
       MIN_PERIOD_DT, MAX_PERIOD_END_DT, ALL_ORDERED
FROM i, o
