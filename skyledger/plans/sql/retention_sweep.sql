WITH stored AS (
    SELECT source AS table_name, month_key, count(*) AS n FROM events
    WHERE source IN ('telem', 'user_log') AND ts IS NOT NULL GROUP BY ALL
),
required AS (
    SELECT table_name, unnest(['2025_01', '2025_02']) AS month_key
    FROM unnest(['telem', 'user_log']) swept(table_name)
)
SELECT table_name, month_key,
    CASE WHEN n IS NULL THEN 'created' WHEN month_key <= '2024_11' THEN 'dropped' ELSE 'kept' END AS action,
    coalesce(n, 0) AS rows_before,
    if(action = 'kept', n, 0) AS rows_after
FROM stored FULL JOIN required USING (table_name, month_key)
