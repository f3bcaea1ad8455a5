WITH price AS (
  SELECT *, dense_rank() OVER (ORDER BY PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, PRICE_TYPE) AS series
  FROM in_price
  WHERE PRICE IS NOT NULL AND NOT isnan(PRICE) AND (PERIOD_END_DT IS NULL OR PERIOD_START_DT <= PERIOD_END_DT)
), change AS (
  SELECT series, PERIOD_START_DT AS day FROM price
  UNION
  SELECT series, PERIOD_END_DT + 1 FROM price WHERE PERIOD_END_DT IS NOT NULL
), stretch AS (
  SELECT series, day, lead(day) OVER (PARTITION BY series ORDER BY day) AS next_day FROM change
), held AS (
  SELECT s.series, s.day, s.next_day, count(DISTINCT p.PRICE) > 1 AS conflict, min(p.PRICE) AS low, max(p.PRICE) AS high
  FROM stretch s LEFT JOIN price p
    ON p.series = s.series AND p.PERIOD_START_DT <= s.day AND (p.PERIOD_END_DT IS NULL OR p.PERIOD_END_DT >= s.day)
  GROUP BY ALL
), run AS (
  SELECT *, count(*) FILTER (NOT conflict) OVER (PARTITION BY series ORDER BY day) AS run FROM held
), conflict AS (
  SELECT series, min(day)::DATE AS CONFLICT_START_DT,
    CASE WHEN bool_and(next_day IS NOT NULL) THEN (max(next_day) - 1)::DATE END AS CONFLICT_END_DT,
    min(low) AS MIN_PRICE, max(high) AS MAX_PRICE
  FROM run WHERE conflict GROUP BY series, run
)
SELECT PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, PRICE_TYPE, CONFLICT_START_DT, CONFLICT_END_DT, MIN_PRICE, MAX_PRICE
FROM conflict JOIN (
  SELECT DISTINCT series, PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, PRICE_TYPE FROM price) USING (series)
