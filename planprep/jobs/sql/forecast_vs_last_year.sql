-- Monthly forecast sums beside the current sell-out of the same month a year earlier.
WITH monthly AS (WITH valid AS (
    SELECT * FROM agg_hyb_fcst
    WHERE PERIOD_DT IS NOT NULL AND PERIOD_END_DT IS NOT NULL AND PERIOD_DT <= PERIOD_END_DT
), starts AS (
    SELECT v.*, CAST(s.b AS DATE) AS B
    FROM valid v,
         LATERAL (SELECT unnest(generate_series(CAST(date_trunc('month', v.PERIOD_DT) AS TIMESTAMP),
                                                CAST(v.PERIOD_END_DT AS TIMESTAMP), INTERVAL 1 MONTH)) AS b) s
), pieces AS (
    SELECT *, greatest(PERIOD_DT, B) AS PS, least(PERIOD_END_DT, CAST(last_day(B) AS DATE)) AS PE,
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
FROM shared),
current_rows AS (WITH m AS (SELECT *, max(MODIFIED_DTTM) OVER (PARTITION BY PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, LOCATION_TO_ID, PERIOD_DT) AS latest FROM in_sell_out),
k AS (SELECT DISTINCT * EXCLUDE (latest) FROM m WHERE MODIFIED_DTTM = latest),
d AS (SELECT *, bool_or(DELETE_FLG = 1) OVER (PARTITION BY PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, LOCATION_TO_ID, PERIOD_DT) AS deleted FROM k)
SELECT * EXCLUDE (deleted) FROM d WHERE NOT deleted),
forecast AS (
    SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CAST(date_trunc('month', PERIOD_DT) AS DATE) AS MONTH_DT, sum(VF_FORECAST_VALUE) AS VF_FORECAST_VALUE,
           sum(ML_FORECAST_VALUE) AS ML_FORECAST_VALUE, sum(HYBRID_FORECAST_VALUE) AS HYBRID_FORECAST_VALUE
    FROM monthly GROUP BY 1, 2, 3),
history AS (
    SELECT p.PRODUCT_LVL_ID6, s.LOCATION_ID AS LOCATION_LVL_ID6, CAST(date_trunc('month', s.PERIOD_DT) + INTERVAL 1 YEAR AS DATE) AS MONTH_DT,
           sum(ORDER_QTY) AS LAST_YEAR_QTY
    FROM current_rows s JOIN (SELECT DISTINCT PRODUCT_ID, PRODUCT_LVL_ID6 FROM in_product) p USING (PRODUCT_ID)
    WHERE s.PERIOD_DT IS NOT NULL GROUP BY 1, 2, 3)
SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, MONTH_DT, VF_FORECAST_VALUE, ML_FORECAST_VALUE, HYBRID_FORECAST_VALUE, LAST_YEAR_QTY,
       HYBRID_FORECAST_VALUE / nullif(LAST_YEAR_QTY, 0) AS RATIO
FROM forecast FULL JOIN history USING (PRODUCT_LVL_ID6, LOCATION_LVL_ID6, MONTH_DT)
WHERE MONTH_DT IN (SELECT MONTH_DT FROM forecast)
