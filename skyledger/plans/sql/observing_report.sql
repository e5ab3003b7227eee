WITH periods AS (
    SELECT ts AS opens, lead(ts) OVER (ORDER BY ts) AS closes
    FROM markers WHERE month_key = '2024_11' AND coalesce(length(ec), 0) <= 20
)
SELECT r.* EXCLUDE (ts) FROM instrument_report r JOIN periods ON opens <= ts AND ts <= closes ORDER BY ts
