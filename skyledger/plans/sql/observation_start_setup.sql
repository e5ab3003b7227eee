SELECT * EXCLUDE (ts)
FROM (SELECT obsname, observer, min(ts) AS started_at FROM named_heartbeats GROUP BY ALL)
ASOF LEFT JOIN filled_state ON started_at >= ts
