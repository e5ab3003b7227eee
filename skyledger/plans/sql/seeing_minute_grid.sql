WITH minutes AS (
    SELECT night, date_trunc('minute', ts) AS start, count(*) AS n, avg(seeing) AS mean FROM readings GROUP BY ALL
),
grid AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MINUTE)) AS minute_start
    FROM minutes GROUP BY night
)
SELECT minute_start, if(a.start = b.start, a.n, 0) AS n_readings,
    if(a.start = b.start, a.mean,
        a.mean + (b.mean - a.mean) * epoch(minute_start - a.start) / epoch(b.start - a.start)) AS seeing
FROM grid ASOF JOIN minutes a ON minute_start >= a.start ASOF JOIN minutes b ON minute_start <= b.start
