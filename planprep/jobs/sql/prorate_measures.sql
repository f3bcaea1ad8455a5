-- Calendar-month pieces with measures shared by day count; original bounds kept.
SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CUSTOMER_LVL_ID4, DISTR_CHANNEL_LVL_ID2, PERIOD_DT, PERIOD_END_DT, SEGMENT_NAME, DEMAND_TYPE, ASSORTMENT_TYPE, CASE WHEN (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) = (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) THEN VF_FORECAST_VALUE ELSE VF_FORECAST_VALUE * (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) / (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) END AS VF_FORECAST_VALUE, CASE WHEN (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) = (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) THEN ML_FORECAST_VALUE ELSE ML_FORECAST_VALUE * (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) / (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) END AS ML_FORECAST_VALUE, CASE WHEN (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) = (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) THEN HYBRID_FORECAST_VALUE ELSE HYBRID_FORECAST_VALUE * (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) / (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) END AS HYBRID_FORECAST_VALUE, OUT_PERIOD_DT, OUT_PERIOD_END_DT FROM (
SELECT v.*, greatest(v.PERIOD_DT, CAST(s.b AS DATE)) AS OUT_PERIOD_DT,
       least(v.PERIOD_END_DT, CAST(last_day(CAST(s.b AS DATE)) AS DATE)) AS OUT_PERIOD_END_DT
FROM agg_hyb_fcst v,
     LATERAL (SELECT unnest(generate_series(CAST(CAST(date_trunc('month', v.PERIOD_DT) AS DATE) AS TIMESTAMP),
                                            CAST(v.PERIOD_END_DT AS TIMESTAMP), INTERVAL 1 MONTH)) AS b) s
WHERE v.PERIOD_DT IS NOT NULL AND v.PERIOD_END_DT IS NOT NULL AND v.PERIOD_DT <= v.PERIOD_END_DT
) p
