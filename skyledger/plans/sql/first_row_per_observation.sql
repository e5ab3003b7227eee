SELECT min(ts_utc) AS ts_utc, obsname, observer FROM named_heartbeats GROUP BY ALL
