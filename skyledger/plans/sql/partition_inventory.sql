WITH held AS (
    SELECT DISTINCT true AS is_log, month_key, ts FROM comment_rows
    UNION ALL
    SELECT false, month_key, ts FROM telemetry
)
SELECT partition_name, parent_table, p.month_key, count(ts) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    starts_with(partition_name, 'partition') AND partition_name != 'partition' AS managed_name
FROM partitions p
LEFT JOIN held ON held.month_key = p.month_key AND is_log = (parent_table = 'user_log_partition')
GROUP BY ALL
