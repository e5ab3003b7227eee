SELECT min(ts_utc) AS ts_utc, obsname, observer FROM named_heartbeats GROUP BY ALL
UNION ALL BY NAME
SELECT ts_utc, message AS comments_changes FROM comments
UNION ALL BY NAME
SELECT ts_utc, s.* EXCLUDE (row_id) FROM numbered_telemetry JOIN report_settings s USING (row_id)
WHERE ts IS NOT NULL
