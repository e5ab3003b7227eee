SELECT ts, seeing, count(*) OVER baseline AS n_baseline, avg(seeing) OVER baseline AS baseline_mean
FROM readings
WINDOW baseline AS (ORDER BY ts RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY seeing - 2 * baseline_mean > 1e-9
