WITH required AS (
    SELECT parent_table, unnest(['2024_12', '2025_01']) AS month_key
    FROM unnest(['telem_partition', 'test_telem_partition']) rolled(parent_table)
)
SELECT parent_table, month_key,
    CASE WHEN p.partition_name IS NULL THEN 'created' WHEN month_key = '2024_10' THEN 'dropped' ELSE 'kept' END
        AS action,
    coalesce(p.partition_name, 'partition_' || month_key) AS partition_name,
    strptime(month_key, '%Y_%m')::DATE AS range_start,
    (range_start + INTERVAL 1 MONTH)::DATE AS range_end,
    if(action = 'created', 0, coalesce(n, 0)) AS rows_before,
    if(action = 'kept', rows_before, 0) AS rows_after
FROM (FROM partitions SEMI JOIN required USING (parent_table)) p
FULL JOIN required USING (parent_table, month_key)
LEFT JOIN (SELECT month_key, count(*) AS n FROM telemetry GROUP BY ALL) USING (month_key)
