SELECT night,
    count(*) FILTER (kind = 'observation') AS n_observations,
    count(*) FILTER (kind = 'comment') AS n_comments,
    count(*) FILTER (kind = 'settings') AS n_setting_rows,
    min(ts_utc) AS first_ts_utc, max(ts_utc) AS last_ts_utc
FROM (
    SELECT 'observation' AS kind, night, min(ts_utc) AS ts_utc
    FROM named_heartbeats GROUP BY night, obsname, observer
    UNION ALL
    SELECT 'comment', night, ts_utc FROM curated_log WHERE message IS NOT NULL
    UNION ALL
    SELECT 'settings', (ts - INTERVAL 12 HOUR)::DATE, ts_utc FROM instrument_report
    WHERE list_count(list_value(*COLUMNS(* EXCLUDE (ts, ts_utc, obsname)))) > 0
)
GROUP BY night
