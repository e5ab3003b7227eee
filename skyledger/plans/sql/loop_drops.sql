WITH states AS (SELECT ts, setting_value AS state FROM instant_reports WHERE setting = 'holoop_state'),
drops AS (
    SELECT ts AS dropped_at, state AS drop_state,
        min(ts) FILTER (state = '2') OVER (ORDER BY ts DESC) AS recovered_at
    FROM states QUALIFY state != '2' AND lag(state) OVER (ORDER BY ts) = '2'
)
SELECT drops.*, count(ts) AS n_comments
FROM drops LEFT JOIN comments ON ts >= dropped_at AND ts < coalesce(recovered_at, 'infinity')
GROUP BY ALL
