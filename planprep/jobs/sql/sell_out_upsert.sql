-- Current state: rows with their business key's latest stamp, repeats once,
-- keys whose latest version is a deletion left out.
WITH m AS (SELECT *, max(MODIFIED_DTTM) OVER (PARTITION BY PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, LOCATION_TO_ID, PERIOD_DT) AS latest FROM in_sell_out),
k AS (SELECT DISTINCT * EXCLUDE (latest) FROM m WHERE MODIFIED_DTTM = latest),
d AS (SELECT *, bool_or(DELETE_FLG = 1) OVER (PARTITION BY PRODUCT_ID, LOCATION_ID, CUSTOMER_ID, DISTR_CHANNEL_ID, LOCATION_TO_ID, PERIOD_DT) AS deleted FROM k)
SELECT * EXCLUDE (deleted) FROM d WHERE NOT deleted
