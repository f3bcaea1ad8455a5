-- The Monday-week split summed by the one level-4 node above each level-6 node.
WITH valid AS (
    SELECT * FROM agg_hyb_fcst
    WHERE PERIOD_DT IS NOT NULL AND PERIOD_END_DT IS NOT NULL AND PERIOD_DT <= PERIOD_END_DT
), starts AS (
    SELECT v.*, CAST(s.b AS DATE) AS B
    FROM valid v,
         LATERAL (SELECT unnest(generate_series(CAST(v.PERIOD_DT - CAST((dayofweek(v.PERIOD_DT) + 6) % 7 AS INTEGER) AS TIMESTAMP),
                                                CAST(v.PERIOD_END_DT AS TIMESTAMP), INTERVAL 7 DAY)) AS b) s
), pieces AS (
    SELECT *, greatest(PERIOD_DT, B) AS PS, least(PERIOD_END_DT, CAST(B + 6 AS DATE)) AS PE,
           date_diff('day', PERIOD_DT, PERIOD_END_DT) + 1 AS OD
    FROM starts
), shared AS (
    SELECT *, date_diff('day', PS, PE) + 1 AS PD FROM pieces
), lines AS (
    SELECT PRODUCT_LVL_ID6, any_value(PRODUCT_LVL_ID4) AS PRODUCT_LVL_ID4 FROM in_product
    GROUP BY PRODUCT_LVL_ID6 HAVING count(DISTINCT PRODUCT_LVL_ID4) = 1
)
SELECT l.PRODUCT_LVL_ID4, s.LOCATION_LVL_ID6, CAST(date_trunc('week', s.PS) AS DATE) AS WEEK_START_DT,
       sum(VF_FORECAST_VALUE * PD / OD) AS VF_FORECAST_VALUE,
       sum(ML_FORECAST_VALUE * PD / OD) AS ML_FORECAST_VALUE,
       sum(HYBRID_FORECAST_VALUE * PD / OD) AS HYBRID_FORECAST_VALUE
FROM shared s LEFT JOIN lines l USING (PRODUCT_LVL_ID6)
GROUP BY ALL
