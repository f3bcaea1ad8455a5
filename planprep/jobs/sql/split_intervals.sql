-- Monday-week pieces beside the unchanged input row.
SELECT v.*, greatest(v.PERIOD_DT, CAST(s.b AS DATE)) AS OUT_PERIOD_DT,
       least(v.PERIOD_END_DT, CAST(CAST(s.b AS DATE) + 6 AS DATE)) AS OUT_PERIOD_END_DT
FROM agg_hyb_fcst v,
     LATERAL (SELECT unnest(generate_series(CAST(CAST(v.PERIOD_DT - CAST(((dayofweek(v.PERIOD_DT) + 1 - 2) % 7 + 7) % 7 AS INTEGER) AS DATE) AS TIMESTAMP),
                                            CAST(v.PERIOD_END_DT AS TIMESTAMP), INTERVAL 7 DAY)) AS b) s
WHERE v.PERIOD_DT IS NOT NULL AND v.PERIOD_END_DT IS NOT NULL AND v.PERIOD_DT <= v.PERIOD_END_DT
