WITH months AS (
    SELECT run_no, 'telem_partition' AS parent_table, unnest(keys) AS month_key
    FROM (
        SELECT 1 AS run_no, ['2024_10', '2024_11', '2024_12'] AS keys
        UNION ALL SELECT unnest([2, 3, 4]), ['2024_11', '2024_12', '2025_01']
        UNION ALL SELECT 5, ['2024_12', '2025_01', '2025_02']
    )
    UNION ALL
    SELECT run_no::INT, 'user_log_partition', unnest(['2024_11', '2024_12']) FROM range(1, 6) runs(run_no)
),
arrivals AS (
    SELECT 'telem_partition' AS parent_table, month_key, ts, 1 AS first_run FROM valid_telemetry
    WHERE in_backfill AND month_key BETWEEN '2024_10' AND '2024_12'
    UNION ALL
    SELECT 'telem_partition', month_key, ts, 3 FROM resent_telemetry
    WHERE in_live AND NOT bad_json AND coalesce(length(ec), 0) <= 20
    UNION ALL
    SELECT 'user_log_partition', month_key, ts, min(if(source = 'user_log', 1, 3)) FROM events
    WHERE source IN ('user_log', 'user_log_resend') AND ec = 'user_log'
        AND NOT bad_json AND coalesce(length(device), 0) <= 50
    GROUP BY month_key, ts
)
SELECT run_no, m.parent_table, m.month_key, count(ts) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM months m
LEFT JOIN arrivals a ON a.parent_table = m.parent_table AND a.month_key = m.month_key AND first_run <= run_no
GROUP BY ALL
