SELECT device, ts AS silent_from, lead(ts) OVER (PARTITION BY device, night ORDER BY ts) AS silent_until,
    epoch_us(silent_until) - epoch_us(ts) AS silent_us
FROM telemetry WHERE ts IS NOT NULL AND device IS NOT NULL
QUALIFY silent_us > 15 * 60000000
