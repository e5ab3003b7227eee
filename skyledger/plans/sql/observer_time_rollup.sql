SELECT ['observer_month', 'observer', 'month', 'total'][grouping(observer, month_key) + 1] AS grain,
    observer, month_key, sum(us)::BIGINT AS observing_us, count(DISTINCT obsname) AS n_obsnames
FROM (SELECT *, epoch_us(lead(ts, 1, ts) OVER (ORDER BY ts)) - epoch_us(ts) AS us FROM statuses)
WHERE observing = 'true' AND observer IS NOT NULL
GROUP BY CUBE (observer, month_key)
HAVING count(*) > 0
