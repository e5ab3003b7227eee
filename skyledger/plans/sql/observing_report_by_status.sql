WITH periods AS (
    SELECT ts AS opens, coalesce(lead(ts) OVER (ORDER BY ts), 'infinity') AS closes
    FROM status_rows WHERE month_key IN ('2024_11', '2024_12') AND coalesce(length(ec), 0) <= 20
    GROUP BY ts QUALIFY bool_or(observing = 'true')
)
SELECT r.* EXCLUDE (ts) FROM instrument_report r JOIN periods ON opens <= ts AND ts < closes ORDER BY ts
