-- The Monday-week split, each measure shared by the average daily sales of the days' months and weekdays.
WITH sold AS (
    SELECT PERIOD_DT AS d, sum(SALES_QTY) AS q
    FROM (SELECT DISTINCT * FROM in_sales WHERE PERIOD_DT IS NOT NULL AND SALES_QTY > 0 AND NOT isnan(SALES_QTY))
    GROUP BY 1),
weights AS (SELECT month(d) AS m, dayofweek(d) AS w, sum(q) / count(*) AS weight FROM sold GROUP BY 1, 2),
valid AS (SELECT row_number() OVER () AS n, * FROM agg_hyb_fcst WHERE PERIOD_DT <= PERIOD_END_DT),
days AS (
    SELECT v.n, CAST(u.d AS DATE) AS d, date_trunc('week', u.d) AS monday
    FROM valid v, LATERAL (SELECT unnest(generate_series(CAST(v.PERIOD_DT AS TIMESTAMP), CAST(v.PERIOD_END_DT AS TIMESTAMP), INTERVAL 1 DAY)) AS d) u),
weighed AS (SELECT n, monday, d, coalesce(weight, 0) AS weight FROM days LEFT JOIN weights ON m = month(d) AND w = dayofweek(d)),
totals AS (SELECT n, sum(weight) AS whole, count(*) AS all_days FROM weighed GROUP BY n),
pieces AS (
    SELECT n, min(d) AS s, max(d) AS e, CASE WHEN any_value(whole) > 0 THEN sum(weight) / any_value(whole) ELSE count(*) / any_value(all_days) END AS share
    FROM weighed JOIN totals USING (n) GROUP BY n, monday)
SELECT PRODUCT_LVL_ID6, LOCATION_LVL_ID6, CUSTOMER_LVL_ID4, DISTR_CHANNEL_LVL_ID2, s AS PERIOD_DT, e AS PERIOD_END_DT, SEGMENT_NAME,
       DEMAND_TYPE, ASSORTMENT_TYPE, VF_FORECAST_VALUE * share AS VF_FORECAST_VALUE, ML_FORECAST_VALUE * share AS ML_FORECAST_VALUE,
       HYBRID_FORECAST_VALUE * share AS HYBRID_FORECAST_VALUE
FROM valid JOIN pieces USING (n)
