SELECT ts AS observing_start, lead(ts) OVER (ORDER BY ts) AS observing_end, count(*) AS n_markers
FROM markers GROUP BY ts
