SELECT ts_utc, message AS comments_changes FROM log_rows
UNION ALL BY NAME
SELECT ts_utc, obsname, observer FROM heartbeats
UNION ALL BY NAME
SELECT ts_utc, s.* EXCLUDE (row_id) FROM numbered_telemetry LEFT JOIN log_settings s USING (row_id)
