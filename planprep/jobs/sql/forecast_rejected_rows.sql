-- Rows with a null bound or a start after the end.
SELECT * FROM agg_hyb_fcst WHERE NOT coalesce(PERIOD_DT <= PERIOD_END_DT, FALSE)
