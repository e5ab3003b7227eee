SELECT time_bucket(INTERVAL 2 MINUTE, ts) - to_minutes(back) AS window_start, count(*) AS n_readings,
    min(seeing) AS min_seeing, avg(seeing) AS mean_seeing, max(seeing) AS max_seeing
FROM (SELECT *, unnest(range(0, 10, 2)) AS back FROM readings)
GROUP BY ALL
