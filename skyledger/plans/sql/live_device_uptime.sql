WITH gaps AS (
    SELECT device, ts, ts - lag(ts) OVER (PARTITION BY device ORDER BY ts) > INTERVAL 30 MINUTE AS after_gap
    FROM telemetry WHERE ts IS NOT NULL AND device IS NOT NULL
)
SELECT device, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY device ORDER BY ts) AS stretch FROM gaps)
GROUP BY device, stretch
