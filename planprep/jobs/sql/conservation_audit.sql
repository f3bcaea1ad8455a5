-- Per series and measure, the valid input sum against the Monday-week split sum.
WITH valid AS (SELECT * FROM agg_hyb_fcst WHERE PERIOD_DT IS NOT NULL AND PERIOD_END_DT IS NOT NULL AND PERIOD_DT <= PERIOD_END_DT),
split AS (SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CUSTOMER_LVL_ID4, DISTR_CHANNEL_LVL_ID2, OUT_PERIOD_DT AS PERIOD_DT, OUT_PERIOD_END_DT AS PERIOD_END_DT, SEGMENT_NAME, DEMAND_TYPE, ASSORTMENT_TYPE, CASE WHEN (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) = (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) THEN VF_FORECAST_VALUE ELSE VF_FORECAST_VALUE * (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) / (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) END AS VF_FORECAST_VALUE, CASE WHEN (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) = (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) THEN ML_FORECAST_VALUE ELSE ML_FORECAST_VALUE * (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) / (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) END AS ML_FORECAST_VALUE, CASE WHEN (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) = (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) THEN HYBRID_FORECAST_VALUE ELSE HYBRID_FORECAST_VALUE * (date_diff('day', OUT_PERIOD_DT, OUT_PERIOD_END_DT) + 1) / (date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1) END AS HYBRID_FORECAST_VALUE FROM (
SELECT v.*, greatest(v.PERIOD_DT, CAST(s.b AS DATE)) AS OUT_PERIOD_DT,
       least(v.PERIOD_END_DT, CAST(CAST(s.b AS DATE) + 6 AS DATE)) AS OUT_PERIOD_END_DT
FROM agg_hyb_fcst v,
     LATERAL (SELECT unnest(generate_series(CAST(CAST(v.PERIOD_DT - CAST(((dayofweek(v.PERIOD_DT) + 1 - 2) % 7 + 7) % 7 AS INTEGER) AS DATE) AS TIMESTAMP),
                                            CAST(v.PERIOD_END_DT AS TIMESTAMP), INTERVAL 7 DAY)) AS b) s
WHERE v.PERIOD_DT IS NOT NULL AND v.PERIOD_END_DT IS NOT NULL AND v.PERIOD_DT <= v.PERIOD_END_DT
) p),
o AS (SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CUSTOMER_LVL_ID4, DISTR_CHANNEL_LVL_ID2, SEGMENT_NAME, DEMAND_TYPE, ASSORTMENT_TYPE, sum(VF_FORECAST_VALUE) AS VF_FORECAST_VALUE, sum(ML_FORECAST_VALUE) AS ML_FORECAST_VALUE, sum(HYBRID_FORECAST_VALUE) AS HYBRID_FORECAST_VALUE FROM valid GROUP BY ALL),
s AS (SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CUSTOMER_LVL_ID4, DISTR_CHANNEL_LVL_ID2, SEGMENT_NAME, DEMAND_TYPE, ASSORTMENT_TYPE, sum(VF_FORECAST_VALUE) AS VF_FORECAST_VALUE, sum(ML_FORECAST_VALUE) AS ML_FORECAST_VALUE, sum(HYBRID_FORECAST_VALUE) AS HYBRID_FORECAST_VALUE FROM split GROUP BY ALL),
j AS (SELECT o.PRODUCT_LVL_ID6, o.LOCATION_LVL_ID6, o.CUSTOMER_LVL_ID4, o.DISTR_CHANNEL_LVL_ID2, o.SEGMENT_NAME, o.DEMAND_TYPE, o.ASSORTMENT_TYPE, o.VF_FORECAST_VALUE AS o_VF_FORECAST_VALUE, s.VF_FORECAST_VALUE AS s_VF_FORECAST_VALUE, o.ML_FORECAST_VALUE AS o_ML_FORECAST_VALUE, s.ML_FORECAST_VALUE AS s_ML_FORECAST_VALUE, o.HYBRID_FORECAST_VALUE AS o_HYBRID_FORECAST_VALUE, s.HYBRID_FORECAST_VALUE AS s_HYBRID_FORECAST_VALUE
      FROM o LEFT JOIN s ON o.PRODUCT_LVL_ID6 IS NOT DISTINCT FROM s.PRODUCT_LVL_ID6 AND o.LOCATION_LVL_ID6 IS NOT DISTINCT FROM s.LOCATION_LVL_ID6 AND o.CUSTOMER_LVL_ID4 IS NOT DISTINCT FROM s.CUSTOMER_LVL_ID4 AND o.DISTR_CHANNEL_LVL_ID2 IS NOT DISTINCT FROM s.DISTR_CHANNEL_LVL_ID2 AND o.SEGMENT_NAME IS NOT DISTINCT FROM s.SEGMENT_NAME AND o.DEMAND_TYPE IS NOT DISTINCT FROM s.DEMAND_TYPE AND o.ASSORTMENT_TYPE IS NOT DISTINCT FROM s.ASSORTMENT_TYPE),
m AS (SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CUSTOMER_LVL_ID4, DISTR_CHANNEL_LVL_ID2, SEGMENT_NAME, DEMAND_TYPE, ASSORTMENT_TYPE, 'VF_FORECAST_VALUE' AS MEASURE, o_VF_FORECAST_VALUE AS ORIG_SUM, s_VF_FORECAST_VALUE AS OUT_SUM FROM j UNION ALL SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CUSTOMER_LVL_ID4, DISTR_CHANNEL_LVL_ID2, SEGMENT_NAME, DEMAND_TYPE, ASSORTMENT_TYPE, 'ML_FORECAST_VALUE' AS MEASURE, o_ML_FORECAST_VALUE AS ORIG_SUM, s_ML_FORECAST_VALUE AS OUT_SUM FROM j UNION ALL SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CUSTOMER_LVL_ID4, DISTR_CHANNEL_LVL_ID2, SEGMENT_NAME, DEMAND_TYPE, ASSORTMENT_TYPE, 'HYBRID_FORECAST_VALUE' AS MEASURE, o_HYBRID_FORECAST_VALUE AS ORIG_SUM, s_HYBRID_FORECAST_VALUE AS OUT_SUM FROM j)
SELECT *, (ORIG_SUM IS NULL AND OUT_SUM IS NULL) OR coalesce(abs(OUT_SUM - ORIG_SUM) <= 1e-8 + 1e-5 * abs(ORIG_SUM), FALSE) AS CONSERVED
FROM m
