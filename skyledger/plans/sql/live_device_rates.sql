SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, device,
    count(*) AS n_rows, count(DISTINCT (ts, ec, msg)) AS n_distinct
FROM telemetry WHERE ts IS NOT NULL GROUP BY ALL
