-- The Monday-week forecast shared among each node's products by their sales at the location.
WITH weekly AS (WITH valid AS (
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
)
SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CUSTOMER_LVL_ID4, DISTR_CHANNEL_LVL_ID2,
       PS AS PERIOD_DT, PE AS PERIOD_END_DT, SEGMENT_NAME, DEMAND_TYPE, ASSORTMENT_TYPE,
       CASE WHEN PD = OD THEN VF_FORECAST_VALUE ELSE VF_FORECAST_VALUE * PD / OD END AS VF_FORECAST_VALUE,
       CASE WHEN PD = OD THEN ML_FORECAST_VALUE ELSE ML_FORECAST_VALUE * PD / OD END AS ML_FORECAST_VALUE,
       CASE WHEN PD = OD THEN HYBRID_FORECAST_VALUE ELSE HYBRID_FORECAST_VALUE * PD / OD END AS HYBRID_FORECAST_VALUE
FROM shared),
numbered AS (SELECT row_number() OVER () AS n, * FROM weekly),
members AS (SELECT DISTINCT PRODUCT_LVL_ID6, PRODUCT_ID FROM in_product),
sold AS (
    SELECT PRODUCT_ID, LOCATION_ID, sum(SALES_QTY) AS weight
    FROM (SELECT DISTINCT * FROM in_sales WHERE SALES_QTY > 0 AND NOT isnan(SALES_QTY)) GROUP BY ALL),
pairs AS (
    SELECT f.n, m.PRODUCT_ID, coalesce(s.weight, 0) AS weight, sum(coalesce(s.weight, 0)) OVER (PARTITION BY f.n) AS total,
           count(*) OVER (PARTITION BY f.n) AS members
    FROM numbered f LEFT JOIN members m USING (PRODUCT_LVL_ID6)
    LEFT JOIN sold s ON s.PRODUCT_ID = m.PRODUCT_ID AND s.LOCATION_ID = f.LOCATION_LVL_ID6),
shares AS (SELECT n, PRODUCT_ID, CASE WHEN total > 0 THEN weight ELSE 1 END AS part, CASE WHEN total > 0 THEN total ELSE members END AS whole
           FROM pairs WHERE total = 0 OR weight > 0)
SELECT PRODUCT_ID, PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CUSTOMER_LVL_ID4, DISTR_CHANNEL_LVL_ID2, PERIOD_DT, PERIOD_END_DT, SEGMENT_NAME,
       DEMAND_TYPE, ASSORTMENT_TYPE, VF_FORECAST_VALUE * part / whole AS VF_FORECAST_VALUE, ML_FORECAST_VALUE * part / whole AS ML_FORECAST_VALUE,
       HYBRID_FORECAST_VALUE * part / whole AS HYBRID_FORECAST_VALUE
FROM numbered JOIN shares USING (n)
