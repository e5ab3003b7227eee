WITH numbered AS (
    SELECT *, lead(ts) OVER (ORDER BY ts) AS next_ts,
        row_number() OVER (ORDER BY ts)
            - row_number() OVER (PARTITION BY observing, obsname, observer ORDER BY ts) AS island
    FROM statuses
)
SELECT min(ts) AS session_start, last(next_ts ORDER BY ts) AS session_end, obsname, observer,
    count(*) AS n_statuses
FROM numbered WHERE observing = 'true' GROUP BY obsname, observer, island
