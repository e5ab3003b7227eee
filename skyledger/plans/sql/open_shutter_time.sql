WITH steps AS (
    SELECT ts, epoch_us(lead(ts) OVER (ORDER BY ts)) - epoch_us(ts) AS us
    FROM (SELECT ts FROM statuses UNION SELECT ts FROM filled_state)
),
arms AS (
    SELECT obsname, us, unnest(['camsci1', 'camsci2']) AS camera, unnest([fwsci1, fwsci2]) AS filter_name,
        unnest([camsci1_shutter_state, camsci2_shutter_state]) AS shutter
    FROM steps ASOF JOIN statuses USING (ts) ASOF JOIN filled_state USING (ts)
    WHERE observing = 'true' AND steps.ts < (SELECT max(ts) FROM statuses)
)
SELECT obsname, camera, filter_name, sum(us)::BIGINT AS open_us FROM arms WHERE shutter = '1' GROUP BY ALL
