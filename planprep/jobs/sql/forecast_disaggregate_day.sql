-- Forecast split: one row per period the valid interval touches, clipped to
-- the interval, each measure shared by day count.
WITH valid AS (
    SELECT * FROM agg_hyb_fcst
    WHERE PERIOD_DT IS NOT NULL AND PERIOD_END_DT IS NOT NULL AND PERIOD_DT <= PERIOD_END_DT
), starts AS (
    SELECT v.*, CAST(s.b AS DATE) AS B
    FROM valid v,
         LATERAL (SELECT unnest(generate_series(CAST(v.PERIOD_DT AS TIMESTAMP),
                                                CAST(v.PERIOD_END_DT AS TIMESTAMP), INTERVAL 1 DAY)) AS b) s
), pieces AS (
    SELECT *, greatest(PERIOD_DT, B) AS PS, least(PERIOD_END_DT, B) AS PE,
           date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1 AS OD
    FROM starts
), shared AS (
    SELECT *, date_diff('day', PS, PE) + 1 AS PD FROM pieces
)
SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CUSTOMER_LVL_ID4, DISTR_CHANNEL_LVL_ID2,
       PS AS PERIOD_DT, PE AS PERIOD_END_DT, SEGMENT_NAME, DEMAND_TYPE, ASSORTMENT_TYPE,
       CASE WHEN PD = OD THEN VF_FORECAST_VALUE ELSE VF_FORECAST_VALUE * PD / OD END AS VF_FORECAST_VALUE,
       CASE WHEN PD = OD THEN ML_FORECAST_VALUE ELSE ML_FORECAST_VALUE * PD / OD END AS ML_FORECAST_VALUE,
       CASE WHEN PD = OD THEN HYBRID_FORECAST_VALUE ELSE HYBRID_FORECAST_VALUE * PD / OD END AS HYBRID_FORECAST_VALUE
FROM shared
