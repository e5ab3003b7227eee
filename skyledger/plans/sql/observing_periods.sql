SELECT ts AS observing_start, lead(ts) OVER (ORDER BY ts) AS observing_end
FROM markers WHERE month_key = '2024_11'
