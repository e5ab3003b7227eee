SELECT obsname, count(*) AS n_readings, min(seeing) AS min_seeing, avg(seeing) AS mean_seeing,
    median(seeing) AS median_seeing, max(seeing) AS max_seeing
FROM readings ASOF JOIN statuses USING (ts)
WHERE observing = 'true' AND obsname IS NOT NULL GROUP BY obsname
